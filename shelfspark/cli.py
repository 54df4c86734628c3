"""Category decisions, data ingestion and ledger audits on Spark."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfspark.execution import stored
from shelfspark.operators.evidence import EXPECTED_COUNTS
from shelfspark.operators.reconciliation import ReconciliationError
from shelfspark.plans.backfill import MatrixHistory
from shelfspark.plans.decision_run import (
    run_decisions_from_fact,
    load_policy,
    release_scorecard,
    run_all_categories,
    run_decisions,
)
from shelfspark.plans.decisions import DECISION_TABLES, build_fact
from shelfspark.plans.incremental import DelistRegistry, FactStore, PriceHistoryStore
from shelfspark.plans.landing import IncompleteFileError, land_files
from shelfspark.plans.ledger_jobs import ClaimStore, LedgerAuditError, audit_ledger
from shelfspark.plans.lineage import detect_lineage_changes
from shelfspark.plans.outputs import read_published
from shelfspark.plans.stored_fact import StoredFact
from shelfspark.policy import DEFAULT_POLICY, Policy, PolicyError
from shelfspark.queries.catalog import QUERIES
from shelfspark.queries.inputs import (
    full_fact,
    load_main_assortment,
    main_fact,
    policy_fact,
)
from shelfspark.session import build_session
from shelfspark.sources.ledger import LEDGER_FILES
from shelfspark.sources.marketplace import Marketplace
from shelfspark.sources.schemas import FACT_INPUT_SCHEMAS
from shelfspark.sources.storage import read_small_file
from shelfspark.sources.tables import read_table
from shelfspark.streaming import reviews, sales
from shelfspark.streaming.runner import read_inbox

# Maps each stream to its job factory and the tables it reads from the inbox instead of the data directory.
STREAMS = {
    "fact": (sales.fact_ingest, ["order_items"]),
    "band-matrix": (sales.live_band_matrix, ["order_items"]),
    "daily-totals": (sales.daily_band_totals, ["order_items"]),
    "promo-monitor": (sales.promo_monitor, ["order_items"]),
    "review-means": (
        lambda source, _, path: reviews.build_review_means_job(source.reviews, path),
        ["order_reviews"],
    ),
    "review-alerts": (reviews.poor_review_alerts, ["order_reviews"]),
    "delivery-match": (
        lambda source, _, path: reviews.build_delivery_review_match_job(
            source.orders, source.reviews, path
        ),
        ["order_headers", "order_reviews"],
    ),
}

_HANDLED_ERRORS = (
    PolicyError,
    ReconciliationError,
    IncompleteFileError,
    LedgerAuditError,
    FileNotFoundError,
)

Command = Callable[[SparkSession, Policy, argparse.Namespace], int | None]


def _run_decide(spark: SparkSession, policy: Policy, args: argparse.Namespace) -> None:
    """Build six reconciled decision tables and a manifest from raw exports."""
    # run_decisions reads the policy files itself, so that it fingerprints the exact bytes it used.
    outputs = run_decisions(
        spark,
        args.exports,
        args.policy or policy,
        args.output,
        dict(args.file),
        args.margins,
    )
    outputs.show(truncate=False)


def _run_store_fact(
    spark: SparkSession, policy: Policy, args: argparse.Namespace
) -> None:
    """Write the fact table for all categories to OUTPUT/fact_items. OUTPUT can then be used as DATA for analyses."""
    fact = build_fact(Marketplace.from_parquet(spark, args.data), policy.price_bands)
    StoredFact.inside(spark, args.output).replace(fact, categories=None)


def _run_analyse(spark: SparkSession, policy: Policy, args: argparse.Namespace) -> None:
    """Publish reconciled decision tables using only a stored fact table."""
    run_decisions_from_fact(spark, args.fact, policy, args.output, args.only).show(
        truncate=False
    )


def _run_lineage(spark: SparkSession, policy: Policy, args: argparse.Namespace) -> int:
    """List the policy and input files that no longer match the manifest of a published run."""
    changes = stored(detect_lineage_changes(spark, args.output, args.exports))
    changes.select("path", "file_role", "change_kind", "size_change").orderBy(
        "path"
    ).show(100, truncate=False)
    return 0 if changes.isEmpty() else 1


def _run_decide_all(
    spark: SparkSession, policy: Policy, args: argparse.Namespace
) -> int:
    """Compute the decisions for all categories in a single run."""
    summary = run_all_categories(
        Marketplace.from_parquet(spark, args.data), policy, args.output
    )
    summary.orderBy("reconciled", "cat").show(100, truncate=False)
    return 0 if summary.filter("NOT reconciled").isEmpty() else 1


def _run_release(spark: SparkSession, policy: Policy, args: argparse.Namespace) -> int:
    """Release the scorecard of an earlier run if it still reconciles with the data, and report the SKUs that differ."""
    scorecard = read_published(spark, args.earlier, "sku_scorecard").withColumn(
        "cat", F.lit(policy.main_category)
    )
    fact = main_fact(spark, args.data, policy, reviews=False)
    released, mismatches = release_scorecard(scorecard, fact, policy, args.output)
    print(f"{'released' if released else 'blocked'}; {mismatches.count()} SKUs differ")
    return 0 if released else 1


def _run_land(spark: SparkSession, policy: Policy, args: argparse.Namespace) -> None:
    """Ingest new CSV files into typed tables. SIZES is a JSON object mapping each file's path to its size in bytes."""
    landed_files = land_files(
        spark,
        args.drops,
        json.loads(read_small_file(spark, args.sizes).text),
        args.data,
    )
    print(f"landed {len(landed_files)} files")


def _run_audit(spark: SparkSession, policy: Policy, args: argparse.Namespace) -> int:
    """Audit an evidence ledger, and write its manifest if it passes."""
    expected_counts = {**EXPECTED_COUNTS, **dict(args.expect)}
    audit = audit_ledger(
        spark,
        args.ledger,
        expected_counts,
        args.output,
        {**LEDGER_FILES, **dict(args.file)},
    )
    print(json.dumps({"status": audit.status, "counts": audit.counts}))
    if not audit.passed:
        audit.errors.groupBy("error_kind").count().orderBy("error_kind").show(
            truncate=False
        )
    return 0 if audit.passed else 1


def _run_backfill(
    spark: SparkSession, policy: Policy, args: argparse.Namespace
) -> None:
    """Backfill missing months in the band matrix history, or recompute a single month."""
    history = MatrixHistory(spark, args.store, policy)
    fact = policy_fact(spark, args.data, policy)
    if args.redo:
        history.redo(fact, args.redo)
    else:
        print(f"computed {len(history.backfill(stored(fact)))} months")


def _run_merge(spark: SparkSession, policy: Policy, args: argparse.Namespace) -> None:
    """Merge one numbered load into a stored table. Loads that were already merged are skipped."""
    match args.table:
        case "fact":
            FactStore(spark, args.store, policy).apply(
                Marketplace.from_parquet(spark, args.data), args.load
            )
        case "prices":
            fact = full_fact(spark, args.data, policy, reviews=False)
            PriceHistoryStore(spark, args.store, policy.price_bands).merge(
                fact, args.load
            )
        case "claims":
            ClaimStore(spark, args.store).merge(
                read_table(spark, args.data, "ledger_claims"), args.load
            )
        case "delist":
            delist = load_main_assortment(spark, args.data, policy).delist
            DelistRegistry(spark, args.store).merge(delist, str(args.load)).groupBy(
                "change_kind"
            ).count().show()


def _run_stream(spark: SparkSession, policy: Policy, args: argparse.Namespace) -> None:
    """Incrementally update a stored table from the Parquet files that arrive in INBOX/<table>/."""
    make_job, tables = STREAMS[args.name]
    input_streams = {
        table: read_inbox(spark, f"{args.inbox}/{table}", table) for table in tables
    }
    job = make_job(
        Marketplace.from_parquet(spark, args.data).replacing(**input_streams),
        policy,
        args.store,
    )
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.drain()
        job.result().show(truncate=False)


def _run_query(spark: SparkSession, policy: Policy, args: argparse.Namespace) -> None:
    """Run a predefined query, and show or save its result."""
    query = QUERIES[args.name]
    options = {"policy": policy, "as_of": args.as_of, "output_dir": args.output_dir}
    params = inspect.signature(query).parameters
    result = query(
        spark,
        args.data,
        **{name: value for name, value in options.items() if value and name in params},
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _make_table_arg_parser(
    tables: Sequence[str], convert: Callable = str
) -> Callable[[str], tuple]:
    def table_setting(text: str) -> tuple:
        table, _, value = text.partition("=")
        if table not in tables or not value:
            raise argparse.ArgumentTypeError(
                f"expected TABLE=VALUE, where TABLE is one of {', '.join(tables)}"
            )
        return table, convert(value)

    return table_setting


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Command,
        /,
        *paths: str,
        policy: bool = True,
        **choices: Sequence[str],
    ):
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, policy=None, margins=None)
        for argument, values in choices.items():
            command.add_argument(
                argument,
                choices=values,
                metavar=argument.upper() if len(values) > 10 else None,
            )
        for path in paths:
            command.add_argument(path, metavar=path.upper())
        if policy:
            command.add_argument(
                "--policy",
                metavar="FILE",
                help="a policy file to use instead of the default",
            )
            command.add_argument(
                "--margins",
                metavar="FILE",
                help="a CSV sheet of margins that replace the policy's",
            )
        return command

    def add_option(
        command: argparse.ArgumentParser, flag: str, parse: Callable, help_text: str
    ) -> None:
        command.add_argument(
            flag,
            action="append",
            default=[],
            type=parse,
            metavar="TABLE=VALUE",
            help=help_text,
        )

    subparsers.add_parser(
        "policy", help="Print the default policy, as a start for your own."
    )
    subparsers.add_parser("queries", help="List the ready-made queries.")

    decide = add_command("decide", _run_decide, "exports", "output")
    add_option(
        decide,
        "--file",
        _make_table_arg_parser(list(FACT_INPUT_SCHEMAS)),
        "the file that holds a table",
    )
    add_command("decide-all", _run_decide_all, "data", "output")
    add_command("store-fact", _run_store_fact, "data", "output")
    analyse = add_command("analyse", _run_analyse, "fact", "output")
    analyse.add_argument(
        "--only",
        nargs="+",
        choices=DECISION_TABLES,
        default=DECISION_TABLES,
        help="the tables wanted",
    )
    add_command("lineage", _run_lineage, "output", "exports", policy=False)
    add_command("release", _run_release, "earlier", "data", "output")
    add_command("land", _run_land, "drops", "sizes", "data", policy=False)

    audit = add_command("audit", _run_audit, "ledger", "output", policy=False)
    add_option(
        audit,
        "--file",
        _make_table_arg_parser(list(LEDGER_FILES)),
        "the file that holds a table",
    )
    add_option(
        audit,
        "--expect",
        _make_table_arg_parser(list(LEDGER_FILES), int),
        "the rows that a table must have",
    )

    backfill = add_command("backfill", _run_backfill, "data", "store")
    backfill.add_argument(
        "--redo",
        type=date.fromisoformat,
        metavar="DAY",
        help="any day of a month to replace",
    )
    merge = add_command(
        "merge",
        _run_merge,
        "data",
        "store",
        table=["fact", "prices", "claims", "delist"],
    )
    merge.add_argument(
        "--load",
        type=int,
        required=True,
        help="the load's number, higher than the last one's",
    )
    stream = add_command(
        "stream", _run_stream, "data", "inbox", "store", name=list(STREAMS)
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at this interval, such as '10 minutes'",
    )

    query = add_command("query", _run_query, "data", name=list(QUERIES))
    query.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="DAY",
        help="for a query that splits time at a day",
    )
    query.add_argument(
        "--output-dir", metavar="FOLDER", help="for a query that publishes files"
    )
    query.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if the input was rejected or a check failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "policy":
        print(DEFAULT_POLICY.to_json(), end="")
        return 0
    if args.command == "queries":
        print(
            "\n".join(
                f"{name:31} {query.__doc__.splitlines()[0]}"
                for name, query in QUERIES.items()
            )
        )
        return 0
    if args.command == "query":
        for option in ("as_of", "output_dir"):
            if (
                getattr(args, option)
                and option not in inspect.signature(QUERIES[args.name]).parameters
            ):
                parser.error(f"{args.name} takes no --{option.replace('_', '-')}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfspark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"shelfspark {args.command}"
    )
    try:
        policy, _ = load_policy(spark, args.policy or DEFAULT_POLICY, args.margins)
        return args.run(spark, policy, args) or 0
    except _HANDLED_ERRORS as error:
        print(f"shelfspark: {error}", file=sys.stderr)
        return 1
