"""Command-line entry point: ``python -m flockmap --config analysis.yaml``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from flockmap.plans.results import STAGES
from flockmap.plans.stages import run_analysis, run_stage
from flockmap.session import build_session
from flockmap.sources.exports import IncompleteInput


def main(argv: Sequence[str] | None = None) -> None:
    """Run a full analysis or a single stage."""
    parser = argparse.ArgumentParser(
        "flockmap", description="Clean, embed and cluster a table."
    )
    parser.add_argument(
        "--config", required=True, help="a YAML or JSON configuration file"
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument("--step", choices=STAGES, help="run only this stage")
    mode_group.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flockmap").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        if args.step:
            results = run_stage(spark, args.config, args.step)
        else:
            results = run_analysis(spark, args.config, args.resume)
    except (ValueError, FileNotFoundError, IncompleteInput) as error:
        parser.exit(2, f"flockmap: {error}\n")
    print(f"Results are in {results.root}")


if __name__ == "__main__":
    main()
