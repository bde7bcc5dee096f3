"""Run one named job and write its result as Parquet.

    python -m cadence <job> <tables folder> <output folder> [name=value ...]

Parameters are given as ``name=value``: integers and decimals become
numbers, ``true``/``false`` booleans, and comma-separated values lists
(``statuses=R,I`` or ``periods=7,30``); anything else stays text (for
example ``as_of="2025-05-03 00:00:00"``). The output folder must not exist.
"""

from __future__ import annotations

import sys

from cadence.plans.catalog import JOBS, run_job
from cadence.session import build_session


def _value(text: str):
    if "," in text:
        return [_value(part) for part in text.split(",")]
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str]) -> int:
    if len(argv) < 3 or argv[0] in ("-h", "--help"):
        print(__doc__.strip())
        print("\njobs: " + ", ".join(sorted(JOBS)))
        return 0 if argv[:1] in (["-h"], ["--help"]) else 2
    name, root, out, *pairs = argv
    params = {key: _value(value) for key, value in (p.split("=", 1) for p in pairs)}
    spark = build_session(app_name=f"cadence-{name}")
    run_job(spark, name, root, **params).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
