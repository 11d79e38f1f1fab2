"""Run a study or a streaming job from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from statloom.plans.cover.job import forest_cover_study
from statloom.plans.houses.job import (
    home_valuations,
    house_price_study,
    price_distribution_report,
)
from statloom.plans.insurance.job import (
    medical_cost_study,
    member_quotes,
    member_segmentation,
)
from statloom.plans.motor.job import motor_study
from statloom.plans.production.job import production_lookup, production_report
from statloom.plans.stocks.job import stock_study
from statloom.session import get_or_create_session
from statloom.streaming.forest_cells import score_arriving_cells
from statloom.streaming.house_sales import track_zipcode_averages
from statloom.streaming.motor_readings import track_temperature_error
from statloom.streaming.production_figures import refresh_yearly_report
from statloom.streaming.stock_prices import track_series_yields


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options use the job's defaults."""
    parser = argparse.ArgumentParser(prog="statloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("source", help="the folder to read")
        subparser.add_argument("output_dir", help="the folder to store results in")
        subparser.set_defaults(job=job)
        return subparser

    production = add_command("production", production_report)
    production.add_argument("--area-code", type=int, help="the area to report on")
    production.add_argument("--item-code", type=int, help="the item to report on")
    production.add_argument("--area-fragment", help="part of an area name to look up")
    production.add_argument("--item-fragment", help="part of an item name to look up")
    lookup = add_command("production-lookup", production_lookup)
    lookup.add_argument("--area", help="an area name, or part of one")
    lookup.add_argument("--item", help="an item name, or part of one")
    houses = add_command("houses", house_price_study)
    houses.add_argument(
        "--new-houses", help="comma-separated files of the houses to value"
    )
    house_prices = add_command("house-prices", price_distribution_report)
    valuation = add_command("house-valuation", home_valuations)
    valuation.add_argument("--homes", help="raw sale files of the homes to value")
    motor = add_command("motor", motor_study)
    motor.add_argument("--voters", type=int, help="the number of neighbours that vote")
    insurance = add_command("insurance", medical_cost_study)
    quotes = add_command("insurance-quotes", member_quotes)
    quotes.add_argument(
        "--applicants", help="comma-separated files of the members to quote"
    )
    segments = add_command("insurance-segments", member_segmentation)
    cover = add_command("cover", forest_cover_study)
    cover.add_argument("--depths", type=int, nargs="+", help="the tree depths to try")
    cover.add_argument(
        "--leaf-sizes", type=int, nargs="+", help="the minimum leaf sizes to try"
    )
    for study in (houses, house_prices, insurance, quotes, segments, cover):
        study.add_argument(
            "--delimited", action="store_true", help="read text files, not Parquet"
        )
    stocks = add_command("stocks", stock_study)
    stocks.add_argument(
        "--start-prices", type=_parse_prices, help="per scenario, such as A=120,B=95"
    )
    stocks.add_argument("--above", type=float, help="the target price")
    stocks.add_argument("--below", type=float, help="the loss limit")
    stocks.add_argument("--strike", type=float, help="the strike of the call option")
    for name, job in (
        ("stream-sales", track_zipcode_averages),
        ("stream-prices", track_series_yields),
        ("stream-readings", track_temperature_error),
        ("stream-cells", score_arriving_cells),
    ):
        add_command(name, job).add_argument(
            "--files-per-batch", type=int, help="the size of a batch"
        )
    refresh = add_command("stream-production", refresh_yearly_report)
    refresh.add_argument(
        "--dimensions-dir", required=True, help="the folder of the star's tables"
    )
    refresh.add_argument("--files-per-batch", type=int, help="the size of a batch")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    source = options.pop("source")
    job(get_or_create_session(), source, **options).show(truncate=40)


def _parse_prices(text: str) -> dict[str, float]:
    pairs = (entry.split("=") for entry in text.split(","))
    return {scenario: float(price) for scenario, price in pairs}
