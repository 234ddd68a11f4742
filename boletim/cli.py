"""Command-line interface: ``python -m boletim`` or ``spark-submit boletim/__main__.py``.

Master, memory and storage credentials are set through Spark's configuration and have no options here.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from boletim.functions.features import age_band_labels
from boletim.layout import ACCESS_LOG_DDL, CENSUS_RAW_DDL, EXAM_RAW_DDL, SUBJECTS
from boletim.operators.search import name_index
from boletim.operators.views import Filters
from boletim.plans import (
    deliveries,
    governance,
    landing,
    merges,
    panels,
    publishing,
    release,
    school_mart,
)
from boletim.plans.restrictions import Restrictions
from boletim.queries import checks, dashboard, indicators, marts, predictions
from boletim.queries import governance as governance_queries
from boletim.sources.csv_folders import CsvFormat
from boletim.sources.exports import export_csv, export_json, export_parquet
from boletim.sources.inputs import Inputs
from boletim.sources.raw_files import RawFolder
from boletim.sources.results import ResultStore
from boletim.sources.trigrams import TrigramIndex
from boletim.sources.warehouse import Warehouse
from boletim.streaming import access, exam, ingest
from boletim.streaming.runner import read_parquet_stream

_EXPORTS = {"parquet": export_parquet, "csv": export_csv, "json": export_json}


def get_builtin_queries() -> dict[str, Callable]:
    modules = (marts, indicators, dashboard, predictions, checks, governance_queries)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query) and query.__module__ == module.__name__
    }


def _etl(spark: SparkSession, args: argparse.Namespace) -> None:
    csv_format = CsvFormat(args.separator, args.encoding, multi_line=args.multi_line)
    school_mart.run_etl(
        spark,
        args.exam_path,
        args.census_path,
        args.output_path,
        args.year,
        args.municipality,
        args.salt,
        csv_format,
    )


def _etl_all(spark: SparkSession, args: argparse.Namespace) -> None:
    csv_format = CsvFormat(args.separator, args.encoding, multi_line=args.multi_line)
    exam_paths = {
        year: args.exam_path.replace("{year}", str(year)) for year in args.years
    }
    census_paths = {
        year: args.census_path.replace("{year}", str(year)) for year in args.years
    }
    school_mart.backfill_from_csv(
        spark,
        exam_paths,
        census_paths,
        args.output_path,
        args.salt,
        args.municipality,
        csv_format,
    )


def _landing(spark: SparkSession, args: argparse.Namespace) -> None:
    manifest = spark.read.parquet(args.manifest_path)
    restrictions = _get_restrictions(spark, args)
    landing.update_from_landing(
        spark, args.landing_path, manifest, args.output_path, args.salt, restrictions
    )


def _downloads(spark: SparkSession, args: argparse.Namespace) -> None:
    manifest = spark.read.parquet(args.manifest_path)
    warehouse = _get_warehouse(spark, args)
    outcomes = landing.publish_downloads(
        args.landing_path, manifest, args.output_path, warehouse, args.table, args.salt
    )
    outcomes.groupBy("status").count().show()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data)
    school_mart.backfill(
        inputs.exam, inputs.census, args.output_path, args.year, args.municipality
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data)
    school_mart.refresh(inputs.exam, inputs.census, args.output_path, args.since)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data)
    publishing.gated_publish(
        inputs.exam,
        inputs.census,
        args.output_path,
        _get_warehouse(spark, args),
        args.salt,
    )


def _deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    landed_files, manifest = map(
        Inputs(spark, args.data).table, ("landed_files", "file_manifest")
    )
    outcomes = deliveries.run_deliveries(
        landed_files, manifest, args.output_path, _get_warehouse(spark, args), args.salt
    )
    outcomes.groupBy("status").count().show()


def _merge_census(spark: SparkSession, args: argparse.Namespace) -> None:
    merges.merge_census(
        spark.read.parquet(args.census_path), args.batch, args.output_path
    )


def _merge_exam(spark: SparkSession, args: argparse.Namespace) -> None:
    exam_df = spark.read.parquet(args.exam_path)
    merges.merge_exam(
        exam_df, args.batch, args.output_path, args.salt, _get_restrictions(spark, args)
    )


def _create_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    publishing.create_joinable_tables(_get_warehouse(spark, args), args.buckets)


def _analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    _get_warehouse(spark, args).analyze(args.table)


def _load_schools(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data)
    publishing.publish_schools(
        inputs.exam, inputs.census, inputs.municipalities, _get_warehouse(spark, args)
    )


def _store(spark: SparkSession, args: argparse.Namespace) -> None:
    publishing.store_candidates(
        Inputs(spark, args.data).exam, _get_warehouse(spark, args), args.salt
    )


def _publish_candidates(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data)
    tables = inputs.exam, inputs.census, inputs.municipalities
    publishing.publish_candidates(
        *tables, args.output_path, args.salt, _get_restrictions(spark, args)
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    exam_df = spark.read.parquet(args.exam_path)
    requests = spark.read.parquet(args.requests_path) if args.requests_path else None
    privacy_rules = args.expired_up_to, args.min_group, _get_restrictions(spark, args)
    release.release_candidates(
        exam_df, args.output_path, args.salt, requests, *privacy_rules
    )


def _retain(spark: SparkSession, args: argparse.Namespace) -> None:
    audit_df = governance.enforce_retention(
        _get_warehouse(spark, args), args.as_of, args.keep_years
    )
    audit_df.groupBy("ano", "action").sum("rows_before", "rows_after").orderBy(
        "ano"
    ).show()


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    requests = Inputs(spark, args.data).table("erasure_requests")
    print(
        f"{governance.erase_candidates(_get_warehouse(spark, args), requests, args.salt)} rows erased"
    )


def _sweep(spark: SparkSession, args: argparse.Namespace) -> None:
    requests = Inputs(spark, args.data).table("erasure_requests")
    governance.sweep(
        _get_warehouse(spark, args), requests, args.salt, args.as_of, args.keep_years
    ).show()


def _stream_files(spark: SparkSession, args: argparse.Namespace) -> None:
    raw_folder = RawFolder(spark, args.raw_path)
    if args.every:
        ingest.watch_files(
            raw_folder, args.output_path, args.every, args.encoding, args.quiet_seconds
        )
    ingest.ingest_files(
        raw_folder, args.output_path, args.encoding, args.quiet_seconds
    ).awaitTermination()


def _stream_candidates(spark: SparkSession, args: argparse.Namespace) -> None:
    exam_stream = read_parquet_stream(spark, args.exam_path, EXAM_RAW_DDL)
    options = args.every, _get_restrictions(spark, args), args.state_partitions
    exam.anonymize_arrivals(
        exam_stream, args.output_path, args.salt, *options
    ).awaitTermination()


def _stream_quality(spark: SparkSession, args: argparse.Namespace) -> None:
    exam_stream = read_parquet_stream(spark, args.exam_path, EXAM_RAW_DDL)
    exam.monitor_quality(
        exam_stream, args.output_path, every=args.every
    ).awaitTermination()


def _stream_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    exam_stream = read_parquet_stream(spark, args.exam_path, EXAM_RAW_DDL)
    census_stream = read_parquet_stream(spark, args.census_path, CENSUS_RAW_DDL)
    query = exam.maintain_school_mart(
        exam_stream, census_stream, args.output_path, args.every, args.state_partitions
    )
    query.awaitTermination()


def _stream_accesses(spark: SparkSession, args: argparse.Namespace) -> None:
    access_stream = read_parquet_stream(spark, args.log_path, ACCESS_LOG_DDL)
    access.count_accesses(
        access_stream, args.output_path, args.every
    ).awaitTermination()


def _panels(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data)
    filters = Filters(
        **{field.name: getattr(args, field.name) for field in fields(Filters)}
    )
    panels.export_panels(
        inputs.schools,
        inputs.candidates,
        inputs.municipalities,
        filters,
        args.output_path,
        args.subject,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    _export_or_show(get_builtin_queries()[args.name](spark, args.data), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _export_or_show(
        _get_warehouse(spark, args).sql(args.statement, args.parameters), args
    )


def _result(spark: SparkSession, args: argparse.Namespace) -> None:
    store = ResultStore(_get_warehouse(spark, args))
    if args.define:
        store.define(args.name, args.define)
    _export_or_show(store.fetch(args.name, args.parameters).rows, args)


def _index_names(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data)
    TrigramIndex(spark, args.index_path).build(
        name_index(inputs.census, inputs.municipalities)
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    _export_or_show(
        TrigramIndex(spark, args.index_path)
        .search(args.terms)
        .orderBy("term", "kind", "pos"),
        args,
    )


def _export_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output_path:
        _EXPORTS[args.format](result, args.output_path)
    else:
        result.show()


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.warehouse_path)


def _get_restrictions(
    spark: SparkSession, args: argparse.Namespace
) -> Restrictions | None:
    return Restrictions.at(spark, args.warehouse_path) if args.warehouse_path else None


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _first_line(path: str) -> str:
    return Path(path).read_text(encoding="utf-8").partition("\n")[0]


def _format_query_catalog() -> str:
    """Format help text listing each built-in query with the first line of its docstring."""
    summaries = {
        name: inspect.getdoc(query).partition("\n")[0]
        for name, query in get_builtin_queries().items()
    }
    return "\n".join(
        ["queries:", *(f"  {name:25} {summary}" for name, summary in summaries.items())]
    )


def _shared_option(name: str, help_text: str, **kwargs) -> argparse.ArgumentParser:
    """Create a parent parser for a shared option, which is required unless it has a default."""
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        name, help=help_text, required="default" not in kwargs, **kwargs
    )
    return parent_parser


def build_parser() -> argparse.ArgumentParser:
    data = _shared_option(
        "--data", "folder with the input tables, each named <table>.parquet"
    )
    output = _shared_option("--output-path", "folder to write to")
    exam_input = _shared_option(
        "--exam-path", "folder of Parquet files with raw exam rows"
    )
    census_input = _shared_option(
        "--census-path", "folder of Parquet files with raw census rows"
    )
    batch = _shared_option(
        "--batch", "name of the batch; one that was merged before is skipped"
    )
    trigger = _shared_option(
        "--every",
        "keep running at this interval, such as '5 minutes', rather than catch up",
        default=None,
    )
    export = _shared_option(
        "--output-path",
        "new folder to export to; default: show the first rows",
        default=None,
    )
    export.add_argument("--format", choices=sorted(_EXPORTS), default="parquet")
    warehouse = _shared_option("--warehouse-path", "folder of the warehouse's tables")
    warehouse.add_argument(
        "--database", default="boletim", help="name of the warehouse in Spark's catalog"
    )
    privacy = _shared_option(
        "--warehouse-path",
        "warehouse whose privacy rules are to govern the output",
        default=None,
    )
    state = _shared_option(
        "--state-partitions",
        "fixed at the first start; default: by the cluster",
        type=int,
        default=None,
    )
    parameters = _shared_option(
        "--parameters",
        'a JSON object, such as {"year": 2023}',
        type=json.loads,
        default=None,
    )
    index = _shared_option("--index-path", "folder of the index of names")
    table = _shared_option("--table", "name of the table in the warehouse")
    downloads = _shared_option(
        "--landing-path", "folder with files below <exame|censo>/<year>/"
    )
    downloads.add_argument(
        "--manifest-path", required=True, help="Parquet table of caminho and sha256"
    )
    retention = _shared_option("--as-of", "the latest year", type=int)
    retention.add_argument("--keep-years", required=True, type=int)
    csv = _shared_option(
        "--separator", "between the fields of the CSV files", default=","
    )
    csv.add_argument("--encoding", default="UTF-8")
    csv.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    salt = argparse.ArgumentParser(add_help=False)
    salt_group = salt.add_mutually_exclusive_group(required=True)
    salt_group.add_argument(
        "--salt-file",
        dest="salt",
        type=_first_line,
        help="file with the salt of the pseudonyms",
    )
    salt_group.add_argument(
        "--salt", help="the salt itself, which other users of the machine can then see"
    )

    parser = argparse.ArgumentParser(
        prog="boletim", description="Exam results and school infrastructure on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    etl_cmd = add_command(
        "etl",
        _etl,
        "build one year and municipality of the school mart from CSV",
        output,
        salt,
        csv,
    )
    etl_cmd.add_argument(
        "--exam-path", required=True, help="file, folder or glob of exam CSVs and ZIPs"
    )
    etl_cmd.add_argument(
        "--census-path",
        required=True,
        help="file, folder or glob of census CSVs and ZIPs",
    )
    etl_cmd.add_argument("--year", required=True, type=int)
    etl_cmd.add_argument(
        "--municipality", required=True, help="municipality code, compared as text"
    )

    etl_all_cmd = add_command(
        "etl-all",
        _etl_all,
        "build many years and municipalities from CSV at once",
        output,
        salt,
        csv,
    )
    etl_all_cmd.add_argument(
        "--exam-path",
        required=True,
        help="as for etl, with {year} standing for each year",
    )
    etl_all_cmd.add_argument(
        "--census-path",
        required=True,
        help="as for etl, with {year} standing for each year",
    )
    etl_all_cmd.add_argument("--years", required=True, type=int, nargs="+")
    etl_all_cmd.add_argument("--municipality", help="default: all")

    landing_options = (downloads, output, salt)
    add_command(
        "landing",
        _landing,
        "keep the school table current from a folder of downloads",
        *landing_options,
        privacy,
    )
    add_command(
        "downloads",
        _downloads,
        "the same through the quality gate into the warehouse",
        *landing_options,
        warehouse,
        table,
    )

    backfill_cmd = add_command(
        "backfill",
        _backfill,
        "build the school mart from the loaded tables",
        data,
        output,
    )
    backfill_cmd.add_argument("--year", type=int, help="default: all")
    backfill_cmd.add_argument("--municipality", help="default: all")

    refresh_cmd = add_command(
        "refresh",
        _refresh,
        "rebuild the partitions of the mart that got late rows",
        data,
        output,
    )
    refresh_cmd.add_argument(
        "--since",
        required=True,
        type=_instant,
        help="ISO date or time, by default in UTC",
    )

    add_command(
        "publish",
        _publish,
        "publish the years that pass the quality gate",
        data,
        output,
        warehouse,
        salt,
    )
    add_command(
        "deliveries",
        _deliveries,
        "take landed files from checksum to warehouse",
        data,
        output,
        warehouse,
        salt,
    )
    add_command(
        "merge-census",
        _merge_census,
        "update the census rows in force",
        census_input,
        batch,
        output,
    )
    merge_options = (exam_input, batch, output, salt, privacy)
    add_command(
        "merge-exam",
        _merge_exam,
        "update the current row of each candidate",
        *merge_options,
    )
    create_tables_cmd = add_command(
        "create-tables",
        _create_tables,
        "declare candidates and schools for fast joins",
        warehouse,
    )
    create_tables_cmd.add_argument(
        "--buckets",
        required=True,
        type=int,
        help="parts per year, best one per million candidates",
    )
    add_command(
        "analyze",
        _analyze,
        "collect a table's column statistics in the metastore",
        warehouse,
        table,
    )
    add_command(
        "load-schools",
        _load_schools,
        "load the schools and their results into the warehouse",
        data,
        warehouse,
    )
    add_command(
        "store",
        _store,
        "load the pseudonymised candidates into the warehouse",
        data,
        warehouse,
        salt,
    )
    add_command(
        "erase", _erase, "erase the candidates who asked for it", data, warehouse, salt
    )
    add_command(
        "retain",
        _retain,
        "archive and drop the candidates of expired years",
        warehouse,
        retention,
    )
    add_command(
        "sweep",
        _sweep,
        "erase and retain in one go, with a receipt",
        data,
        warehouse,
        salt,
        retention,
    )
    publish_options = (data, output, salt, privacy)
    add_command(
        "publish-candidates",
        _publish_candidates,
        "publish the candidates with their schools' attributes",
        *publish_options,
    )

    release_cmd = add_command(
        "release",
        _release,
        "publish candidates for outside use",
        exam_input,
        output,
        salt,
        privacy,
    )
    release_cmd.add_argument(
        "--requests-path",
        help="Parquet table of erasure requests, which are remembered",
    )
    release_cmd.add_argument(
        "--expired-up-to",
        type=int,
        help="the last year to leave out, which is remembered",
    )
    release_cmd.add_argument(
        "--min-group",
        type=int,
        default=release.MIN_GROUP,
        help="people who must look alike",
    )

    stream_files_cmd = add_command(
        "stream-files",
        _stream_files,
        "stage each raw file once as it lands",
        output,
        trigger,
    )
    stream_files_cmd.add_argument(
        "--raw-path",
        required=True,
        help="raw storage, into whose folder files/ anyone may copy",
    )
    stream_files_cmd.add_argument(
        "--encoding",
        default="UTF-8",
        choices=["UTF-8", "ISO-8859-1"],
        help="of files copied in",
    )
    stream_files_cmd.add_argument(
        "--quiet-seconds",
        type=float,
        default=60,
        help="how long a copy must have stopped growing",
    )
    stream_options = (exam_input, output, salt, trigger, privacy, state)
    add_command(
        "stream-candidates",
        _stream_candidates,
        "anonymise arriving exam rows",
        *stream_options,
    )
    add_command(
        "stream-quality",
        _stream_quality,
        "watch the quality of arriving exam rows",
        exam_input,
        output,
        trigger,
    )
    add_command(
        "stream-mart",
        _stream_mart,
        "keep the mart current",
        exam_input,
        census_input,
        output,
        trigger,
        state,
    )
    stream_accesses_cmd = add_command(
        "stream-accesses",
        _stream_accesses,
        "count report accesses per hour",
        output,
        trigger,
    )
    stream_accesses_cmd.add_argument(
        "--log-path",
        required=True,
        help="folder of Parquet files with rows of the access log",
    )

    panels_cmd = add_command(
        "panels",
        _panels,
        "export every panel of the dashboard for one state of its filters",
        data,
        output,
    )
    panels_cmd.add_argument("--years", type=int, nargs="+", default=())
    panels_cmd.add_argument("--schools", nargs="+", default=(), help="school codes")
    panels_cmd.add_argument(
        "--network", help="Estadual, Municipal or Privada, in any case"
    )
    panels_cmd.add_argument("--district")
    panels_cmd.add_argument(
        "--municipality", help="municipality code, compared as text"
    )
    panels_cmd.add_argument(
        "--subject",
        choices=SUBJECTS,
        help="default: maths or the overall score, as suits each panel",
    )
    panels_cmd.add_argument("--age-band", choices=age_band_labels())
    panels_cmd.add_argument(
        "--socio-min",
        type=float,
        help="lowest socio-economic index of a school, from 0 to 1",
    )
    panels_cmd.add_argument(
        "--socio-max",
        type=float,
        help="highest socio-economic index of a school, from 0 to 1",
    )

    query_cmd = add_command(
        "query", _query, "show or export a ready-made result", data, export
    )
    query_cmd.add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="name",
        help="one of the queries below",
    )
    query_cmd.epilog, query_cmd.formatter_class = (
        _format_query_catalog(),
        argparse.RawDescriptionHelpFormatter,
    )

    sql_cmd = add_command(
        "sql",
        _sql,
        "show or export the result of SQL over the warehouse",
        warehouse,
        export,
        parameters,
    )
    sql_cmd.add_argument(
        "statement", help="Spark SQL, in which :name stands for a parameter"
    )

    result_cmd = add_command(
        "result",
        _result,
        "serve a named result, computing it if need be",
        warehouse,
        export,
        parameters,
    )
    result_cmd.add_argument("name")
    result_cmd.add_argument(
        "--define",
        metavar="STATEMENT",
        help="the SQL that the name stands for from now on",
    )

    add_command(
        "index-names",
        _index_names,
        "index the names of schools, municipalities and districts",
        data,
        index,
    )
    search_cmd = add_command(
        "search",
        _search,
        "find names in the index, ignoring case and accents",
        index,
        export,
    )
    search_cmd.add_argument("terms", nargs="+")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("boletim").setLevel(logging.INFO)
    args.run(SparkSession.builder.appName("boletim").getOrCreate(), args)
