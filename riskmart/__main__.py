"""Run one job and show its result: ``python -m riskmart <job> <folder> [rows]``.

``<job>`` is a function of ``riskmart.jobs`` taking (spark, folder), such as
``default_rate_by_application_month`` or ``monitoring_table``; ``<folder>``
holds the raw tables as ``<name>.parquet``.
"""

from __future__ import annotations

import sys

from riskmart import jobs
from riskmart.session import local_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or not callable(getattr(jobs, argv[0], None)) or argv[0].startswith("_"):
        print(__doc__, file=sys.stderr)
        return 2
    spark = local_session()
    rows = int(argv[2]) if len(argv) > 2 else 20
    getattr(jobs, argv[0])(spark, argv[1]).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
