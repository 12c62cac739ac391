"""Run one job from the command line (for spark-submit or a scheduler task).

    python -m snapreg JOB ROOT [OUT]

Runs JOB over the tables in ROOT.  With OUT the result is stored as a new
Parquet version under OUT/JOB; the file branch (``file_branch``) writes its
clean rows and summary as CSV tables instead.  Exits with status 1 when the
job needs a facility dump and none has landed.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from snapreg.jobs import JOBS
from snapreg.plans import file_branch
from snapreg.sources.sinks import replace_table
from snapreg.sources.snapshots import NoSnapshotError


def main(argv: list[str]) -> int:
    if len(argv) < 2 or (argv[0] not in JOBS and argv[0] != "file_branch"):
        print(__doc__.strip(), file=sys.stderr)
        print("jobs: file_branch, " + ", ".join(sorted(JOBS)), file=sys.stderr)
        return 2
    name, root = argv[0], argv[1]
    out = argv[2] if len(argv) > 2 else None
    spark = SparkSession.builder.appName(f"snapreg-{name}").getOrCreate()
    try:
        if name == "file_branch":
            if out is None:
                print("file_branch needs OUT", file=sys.stderr)
                return 2
            for table, path in file_branch.write_file_branch(spark, root, out).items():
                print(f"{table}\t{path}")
            return 0
        df = JOBS[name](spark, root)
        if out:
            print(replace_table(df, f"{out.rstrip('/')}/{name}"))
        else:
            df.show(50, truncate=False)
        return 0
    except NoSnapshotError as exc:
        print(f"{name}: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
