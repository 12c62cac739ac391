"""Licence statements in documents, by ordered signature rules.

Each rule is a regular expression over the document's words, with a label, a
rank and a keyword.  A document that names none of a few general keywords is
done at once; otherwise the rules whose own keyword occurs are run.  Where
detections overlap, one inside a longer one is dropped ("general public
license" inside "gnu lesser general public license version 3"), and of two
over the same words the rule that stands first in the list wins.

Everything here is Spark SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreg.workspace import checkpoint_root

# Phrases that are always reported, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Every rule's text holds one of these, so a document without any of them is done.
GATE = ("licen", "cc by", "cc0", " rights ", "commons", "copyright", "copyleft", "public domain", "spdx", "gpl", "gfdl", " bsd",
        "bsd ", "permission", "redistribution", "proprietary", "unauthori", "warranty", "apache ", "mpl ", "epl ", "cddl ",
        "eupl ", "artistic ", "osl ", "afl ", "ogl ", "ofl ")
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str


# Creative Commons terms: short form, then the words of the long form.
CC_TERMS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
            "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
            "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"}
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0", "")
GNU = {"agpl": ("affero general public license", ("3.0", "1.0", "")),
       "lgpl": ("(?:lesser|library) general public license", ("3.0", "2.1", "2.0", "")),
       "gfdl": ("free documentation license", ("1.3", "1.2", "1.1", "")),
       "gpl": ("general public license", ("3.0", "2.0", "1.0", ""))}
# Families with numbered versions: words of the name, short name, versions.
VERSIONED = {"apache": ("apache (?:software )?license", "apache", ("2.0", "1.1", "1.0", "")),
             "mpl": ("mozilla public license", "mpl", ("2.0", "1.1", "1.0", "")),
             "epl": ("eclipse public license", "epl", ("2.0", "1.0", "")),
             "cddl": ("common development and distribution license", "cddl", ("1.1", "1.0", "")),
             "eupl": ("european union public licen[cs]e", "eupl", ("1.2", "1.1", "1.0", "")),
             "artistic": ("artistic license", "artistic", ("2.0", "1.0", "")),
             "osl": ("open software license", "osl", ("3.0", "2.1", "2.0", "1.0", "")),
             "afl": ("academic free license", "afl", ("3.0", "2.1", "2.0", "1.2", "1.1", "")),
             "ogl": ("open government licen[cs]e", "ogl", ("3.0", "2.0", "1.0", "")),
             "ofl": ("open font license", "ofl", ("1.1", "1.0", ""))}
SINGLE = (
    Rule("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    Rule("cc0", "commons zero", r"creative commons zero(?: v?1 0)?(?: universal)?"),
    Rule("public-domain", "public domain", r"(?:dedicated to|released into|placed in|in) the public domain"),
    Rule("public-domain", "public domain mark", r"public domain mark(?: 1 0)?"),
    Rule("mit", "mit license", r"(?:the )?mit license"),
    Rule("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    Rule("isc", "isc license", r"(?:the )?isc license"),
    Rule("isc", "permission to use copy modify", r"permission to use copy modify and or distribute this software"),
    Rule("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?"),
    Rule("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: license)?"),
    Rule("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?"),
    Rule("bsd", "bsd license", r"bsd license"),
    Rule("bsd", "redistribution and use in source", r"redistribution and use in source and binary forms"),
    Rule("zlib", "zlib", r"zlib(?: libpng)? license"),
    Rule("boost", "boost software license", r"boost software license(?: version)?(?: 1 0)?"),
    Rule("unlicense", "unlicense", r"(?:the )?unlicense"),
    Rule("wtfpl", "what the fuck", r"do what the fuck you want to public license"),
    Rule("odbl", "open database license", r"open (?:data commons )?(?:open )?database license(?: v?1 0)?"),
    Rule("odc-by", "open data commons attribution", r"open data commons attribution license(?: v?1 0)?"),
    Rule("pddl", "public domain dedication", r"public domain dedication and licen[cs]e(?: v?1 0)?"),
    Rule("proprietary", "proprietary", r"proprietary and confidential"),
    Rule("proprietary", "may not be reproduced", r"may not be reproduced (?:\w+ ){0,8}without (?:\w+ ){0,4}permission"),
    Rule("proprietary", "unauthorized", r"unauthori[sz]ed (?:copying|reproduction|distribution|use) (?:\w+ ){0,6}prohibited"),
    Rule("no-warranty", "warranty", r"without warranty of any kind"),
    Rule("copyright", "copyright", r"copyright(?: c)? (?:19|20)\d\d(?: (?:19|20)\d\d)?"),
    Rule("copyleft", "copyleft", r"copyleft"),
)


def _number(version: str) -> str:
    """A version as words; the last zero may be missing ("version 3" for 3.0)."""
    major, _, minor = version.partition(".")
    return rf"(?:version |v )?v?{major}(?: {minor})?" if minor == "0" else rf"(?:version |v )?v?{major} {minor}"


def rules() -> list[Rule]:
    """All rules in order: of two detections over the same words, the earlier rule wins."""
    out = []
    for term, words in CC_TERMS.items():
        for version in CC_VERSIONS:
            label = f"cc-{term}" + (f"-{version}" if version else "")
            tail = f" {_number(version)}(?: international| unported)?" if version else ""
            out += [Rule(label, "cc by", f"cc {term.replace('-', ' ')}{tail}"),
                    Rule(label, "creative commons", f"creative commons {words}(?: license)?{tail}(?: license)?")]
    for name, (words, versions) in GNU.items():
        for version in versions:
            label = name + (f"-{version}" if version else "")
            later = "(?: only| or (?:any )?later(?: version)?)?"
            tail = f" {_number(version)}{later}" if version else ""
            out += [Rule(label, "documentation license" if name == "gfdl" else "general public license", f"(?:gnu )?{words}{tail}"),
                    Rule(label, name, f"(?:gnu )?{name}(?: license)?{tail}")]
            if version:
                out.append(Rule(label, name, f"{name}v?{version.replace('.', ' ').removesuffix(' 0')}{later}"))
    for name, (words, short, versions) in VERSIONED.items():
        for version in versions:
            label = name + (f"-{version}" if version else "")
            tail = f" {_number(version)}" if version else ""
            keyword = words.split(" ")[0]
            out.append(Rule(label, keyword, f"(?:the )?{words}{tail}"))
            if version:
                out.append(Rule(label, f"{short} ", f"{short}{tail}"))
    return [*out, *SINGLE]


def normal_words(text: Column) -> Column:
    """The words in lower case with one space before, between and after them; " " if there are none.

    Lower-casing may change letters beyond A-Z too; no phrase or rule has those.
    """
    return F.concat(F.lit(" "), F.ltrim(F.concat(F.trim(F.regexp_replace(F.lower(
        F.regexp_replace(text, SEPARATORS, " ")), " +", " ")), F.lit(" "))))


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _matches(words: Column) -> Column:
    """Per rule whose keyword occurs and that matches: rank, label and places (gap before, length and words of each match)."""
    table = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                               F.lit(f" {r.pattern}(?= )").alias("pattern")) for i, r in enumerate(rules())])

    def places(rule: Column) -> Column:
        # The text behind the last match is a gap without a match; it goes later.
        return F.zip_with(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), F.split(words, rule["pattern"]), lambda match, gap: F.struct(
            F.length(gap).alias("gap"), F.length(match).alias("length"), _spaces(match).alias("words")))

    named = F.filter(table, lambda r: F.contains(words, r["keyword"]))
    found = F.transform(named, lambda r: F.struct(r["rank"].alias("rank"), r["label"].alias("label"), places(r).alias("places")))
    return F.filter(found, lambda r: F.size(r["places"]) > 1)


def strongest(found: DataFrame) -> DataFrame:
    """doc_id, text_key, labels, inside (words) of the detections that no longer one contains.

    Of several over the same words only the first rule's stays.  In order of
    their beginnings, longer ones first, a detection is contained exactly if an
    earlier one reaches as far, so one running maximum settles any number of them.
    """
    text = ["doc_id", "text_key"]
    hits = found.where("size(found) > 0").dropDuplicates(text).select(*text, F.explode("found").alias("rule"))
    hits = hits.select(*text, "rule.rank", "rule.label", F.posexplode("rule.places").alias("number", "place")).where("place.length is not null")
    up_to_here = Window.partitionBy(*text, "rank").orderBy("number")
    hits = hits.withColumn("last", F.sum(F.col("place.gap") + F.col("place.length")).over(up_to_here))
    hits = hits.withColumn("first", F.col("last") - F.col("place.length"))
    earlier = Window.partitionBy(*text).orderBy("first", F.desc("last"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    hits = hits.withColumn("reach", F.max("last").over(earlier)).where("reach is null or last > reach")
    return hits.groupBy(*text).agg(F.collect_set("label").alias("labels"), F.sum("place.words").alias("inside"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts all places of the base phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word number where one starts.
    ``score`` is the share of the document's words inside detections.  A null
    text counts as empty: no words, no labels, score 0.  Repeated rows have
    equal results, an empty table gives no rows, other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       normal_words(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("words"))
    rows = rows.withColumn("n_words", _spaces(F.col("words")) - 1)
    places = []
    for phrase, label in BASE_PHRASES.items():
        parts = F.split("words", f" {phrase}(?= )")
        last = F.col("n_words") - (_spaces(F.element_at(parts, -1)) - 1) - len(phrase.split())
        places.append(F.when(F.contains("words", F.lit(f" {phrase} ")), F.struct(
            F.lit(label).alias("label"), (F.size(parts) - 1).cast("long").alias("times"),
            _spaces(parts[0]).alias("first"), last.alias("last"))))
    gate = functools.reduce(operator.or_, [F.contains("words", F.lit(k)) for k in GATE])
    rows = rows.withColumn("base", F.when(gate, F.array_compact(F.array(*places))))
    rows = rows.withColumn("found", F.when(gate, _matches(F.col("words"))))
    # The texts are read once; what is left of them is a few numbers per match.
    rows = rows.select("doc_id", F.xxhash64("words").alias("text_key"), "n_words", "base", "found").checkpoint()
    same = strongest(rows).withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    rows = rows.join(same, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    base_labels = F.coalesce(F.transform("base", lambda p: p["label"]), F.array().cast("array<string>"))
    labels = F.coalesce("labels", F.array().cast("array<string>"))
    inside = F.coalesce("inside", F.lit(0))
    return rows.select(
        "doc_id", "n_words",
        F.coalesce(F.aggregate("base", F.lit(0).cast("long"), lambda n, p: n + p["times"]), F.lit(0)).alias("n_base"),
        F.array_min(F.transform("base", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("base", lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, labels)), ",").alias("labels"),
        F.least(F.lit(1.0), inside / F.greatest(F.col("n_words"), F.lit(1))).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of every document."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
