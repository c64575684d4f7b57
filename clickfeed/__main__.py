"""Command line: ``python -m clickfeed HIT_PATH [OUTPUT]``.

Extracts one row per purchased product from a hit file (headered TSV) or a parquet
hit table.  With OUTPUT (a new folder) the rows are written there as parquet; without it every
row is printed as tab-separated text, streamed one partition at a time.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from clickfeed.plans.clickstream import extract_purchases


def main(argv: list[str]) -> int:
    if len(argv) not in (1, 2):
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("clickfeed-purchases").getOrCreate()
    try:
        rows = extract_purchases(spark, argv[0])
        if len(argv) == 2:
            rows.write.parquet(argv[1])
        else:
            print("\t".join(rows.columns))
            for r in rows.toLocalIterator():
                print("\t".join("" if v is None else str(v) for v in r))
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
