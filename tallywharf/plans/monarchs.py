"""Load, flatten, validate and profile three-level JSON files of eras, houses and monarchs.

The ``eras`` argument has one row per document, with ``file_path``, ``era_index`` and the variant ``era_doc``. Very
large eras are split into chunks; see ``sources.json_files.explode_documents``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.functions.documents import (
    array_to_columns,
    get_date,
    get_array,
    get_json_type,
    get_string,
    get_value,
)
from tallywharf.functions.evaluation import evaluate_once
from tallywharf.operators.flatten import flatten, flatten_keys
from tallywharf.operators.ordering import number_rows
from tallywharf.plans.json_loads import load_raw_documents
from tallywharf.scratch import materialize
from tallywharf.session import get_shuffle_parallelism
from tallywharf.sources.json_files import (
    extract_raw_member,
    parse_files,
    read_documents,
    explode_documents,
)
from tallywharf.sources.stage import Stage
from tallywharf.sources.table import Table, create_table_as
from tallywharf.sources.warehouse import read_table

# Monarch keys that hold dates and name lists, respectively.
DATE_KEYS = ("Birth", "Start of Reign", "End of Reign", "Death")
NAME_LIST_KEYS = {"nickname": "Nickname", "consort": "Consort/Queen Consort"}

# Nested array keys on the path from an era to its monarchs.
NESTED_LISTS = ("Houses", "Monarchs")

POSITION_COLUMNS = ("file_path", "era_index", "house_index", "monarch_index")


def describe_documents(documents: DataFrame) -> DataFrame:
    """Return each raw document's JSON text, era name and house count."""
    house_count = F.array_size(get_array("document", "Houses")) + _list_offset("Houses")
    summaries = documents.select(
        "file_path",
        "doc_index",
        F.expr(
            "IF(json_text IS NULL AND skipped IS NULL, to_json(document), json_text) AS json_data"
        ),
        get_string("document", "Era").alias("era"),
        house_count.alias("house_count"),
        "skipped",
    )
    # In a split document, the first chunk holds the JSON text and the last chunk holds the last house.
    merged_chunks = summaries.filter("skipped IS NOT NULL").groupBy(
        "file_path", "doc_index"
    )
    merged_chunks = merged_chunks.agg(*map(F.max, ("json_data", "era", "house_count")))
    return summaries.filter("skipped IS NULL").drop("skipped").union(merged_chunks)


def load_era_lines(stage: Stage, raw_table: Table) -> DataFrame:
    """Load JSON Lines files whose records hold an era in ``doc``, along with its ``source`` and ``doc_index``.

    Return one row per line with ``source``, ``doc_index`` and the era's JSON text and name. Malformed lines populate
    only ``rejected_line``.
    """
    eras = load_raw_documents(stage, raw_table, json_lines=True).select(
        get_string("document", "source").alias("source"),
        get_value("document", "doc_index", as_type="bigint").alias("doc_index"),
        F.coalesce(
            extract_raw_member("json_text", "doc"),
            F.to_json(get_value("document", "doc")),
        ).alias("json_data"),
        get_string("document", "doc", "Era").alias("era"),
    )
    return eras.unionByName(
        raw_table.companion("quarantine").read().select("rejected_line"),
        allowMissingColumns=True,
    )


def load_hierarchy(stage: Stage, raw_table: Table, flat_table: Table) -> DataFrame:
    """Load ``raw_table`` from the stage, then overwrite ``flat_table`` with wide monarch rows numbered by birth date."""
    documents = load_raw_documents(stage, raw_table, lists=NESTED_LISTS)
    eras = documents.withColumnsRenamed(
        {"doc_index": "era_index", "document": "era_doc"}
    )
    return create_table_as(build_wide_monarchs(eras), flat_table)


def explode_monarchs(
    eras: DataFrame, keep_childless: bool = False, convert_names: bool = False
) -> DataFrame:
    """Explode each house's ``Monarchs`` into rows with the variant ``monarch``, its position, ``era`` and ``house``.

    Non-string era and house names become null, or JSON text if ``convert_names`` is set. Parent documents are dropped
    during flattening to avoid copying them into every child row.
    """
    get_name = _value_as_string if convert_names else get_string
    named_df = eras.withColumn("era", get_name("era_doc", "Era"))
    houses = flatten(
        named_df,
        get_array("era_doc", "Houses"),
        "house_doc",
        "house_index",
        keep_childless,
    )
    named_df = houses.withColumn("house", get_name("house_doc", "House"))
    monarchs = flatten(
        named_df,
        get_array("house_doc", "Monarchs"),
        "monarch",
        "monarch_index",
        keep_childless,
    )
    index_key_pairs = zip(POSITION_COLUMNS[2:], NESTED_LISTS, strict=True)
    reindexed_df = monarchs.withColumns(
        {index: F.col(index) + _list_offset(key) for index, key in index_key_pairs}
    )
    return reindexed_df.drop("era_doc", "house_doc", "json_text", "skipped")


def build_wide_monarchs(eras: DataFrame) -> DataFrame:
    """Return one typed row per monarch, with ``id`` assigned by birth date (nulls last), then source position."""
    # Sort only birth dates and positions. Extracting the other fields is most of the work, so it runs after the single
    # shuffle that joins monarchs to their IDs, which also spreads a very large file's rows across partitions.
    monarchs = explode_monarchs(eras, convert_names=True)
    births = materialize(
        monarchs.select(*POSITION_COLUMNS, get_date("monarch", "Birth").alias("birth")),
        "births",
    )
    row_ids = number_rows(
        births, [F.asc_nulls_last("birth"), *POSITION_COLUMNS], "id"
    ).drop("birth")
    return (
        monarchs.repartition(
            get_shuffle_parallelism(eras.sparkSession), *POSITION_COLUMNS
        )
        .join(row_ids, list(POSITION_COLUMNS))
        .select(
            "id",
            F.expr("monarch_index + 1 AS inter_house_id"),
            "era",
            "house",
            _value_as_string("monarch", "Name").alias("name"),
            *array_to_columns("monarch", NAME_LIST_KEYS["nickname"], 3, "nickname"),
            get_date("monarch", "Birth").alias("birth"),
            _value_as_string("monarch", "Place of Birth").alias("place_of_birth"),
            get_date("monarch", "Start of Reign").alias("start_of_reign"),
            *array_to_columns(
                "monarch", NAME_LIST_KEYS["consort"], 3, "queen_or_queen_consort"
            ),
            get_date("monarch", "End of Reign").alias("end_of_reign"),
            _value_as_string("monarch", "Duration").alias("duration"),
            get_date("monarch", "Death").alias("death"),
            _value_as_string("monarch", "Age at Time of Death").alias(
                "age_at_time_of_death_years"
            ),
            _value_as_string("monarch", "Place of Death").alias("place_of_death"),
            _value_as_string("monarch", "Burial Place").alias("burial_place"),
        )
    )


def count_flattening_losses(files: DataFrame) -> DataFrame:
    """Return each file's ``is_json`` flag, ``monarchs`` count and counts of data the wide table would silently drop.

    Dropped data covers houses without monarchs, unparseable dates and name lists that aren't arrays.
    """
    parsed = parse_files(files, NESTED_LISTS, keep_text=False).withColumn(
        "is_json", F.isnotnull("documents")
    )
    eras = explode_documents(parsed, "era_doc", "era_index", keep_childless=True)
    invalid_dates = (
        _has_value(key) & F.isnull(get_date("monarch", key)) for key in DATE_KEYS
    )
    invalid_lists = (
        _has_value(key) & F.isnull(get_array("monarch", key))
        for key in NAME_LIST_KEYS.values()
    )
    return (
        explode_monarchs(eras, keep_childless=True)
        .groupBy("file_path", "is_json")
        .agg(
            F.count("monarch_index").alias("monarchs"),
            F.expr("count(house_index) - count(monarch_index) AS empty_houses"),
            sum(map(F.count_if, invalid_dates)).alias("bad_dates"),
            sum(map(F.count_if, invalid_lists)).alias("non_array_names"),
        )
    )


def profile_keys(eras: DataFrame) -> DataFrame:
    """Count monarchs and files for each combination of key and JSON value type."""
    entries = flatten_keys(explode_monarchs(eras), "monarch", "key_name", "value")
    counts_by_file = entries.groupBy(
        "key_name", get_json_type("value").alias("value_type"), "file_path"
    ).count()
    return counts_by_file.groupBy("key_name", "value_type").agg(
        F.sum("count").alias("monarchs"), F.count("*").alias("files")
    )


def explode_name_lists(eras: DataFrame) -> DataFrame:
    """Return one row per string-valued nickname or consort, treating a scalar string as a one-element array."""
    name_structs = (
        F.struct(F.lit(kind).alias("kind"), get_value("monarch", key).alias("names"))
        for kind, key in NAME_LIST_KEYS.items()
    )
    name_lists = explode_monarchs(eras).select(
        *POSITION_COLUMNS, F.inline(F.array(*name_structs))
    )
    entries = flatten(
        name_lists,
        F.coalesce(get_array("names"), F.array("names")),
        "entry",
        "name_index",
    )
    return entries.select(
        *POSITION_COLUMNS, "kind", "name_index", get_string("entry").alias("value")
    ).filter("value IS NOT NULL")


def summarize_successions(eras: DataFrame) -> DataFrame:
    """Return the monarch count, reign date range and names in reign order for each era and house."""
    reign_start = get_date("monarch", "Start of Reign")
    reign_end = get_date("monarch", "End of Reign")
    reigns = explode_monarchs(eras).select(
        "era",
        "house",
        evaluate_once(
            name=get_string("monarch", "Name"), began=reign_start, ended=reign_end
        ),
    )
    # Pre-aggregate by decade to sort very large houses in parallel; the final step only concatenates the sorted strings.
    decades = reigns.groupBy("era", "house", F.expr("year(began) DIV 10")).agg(
        F.count("*").alias("monarchs"),
        F.min("began").alias("began"),
        F.max("ended").alias("ended"),
        F.expr("listagg(name, ',') WITHIN GROUP (ORDER BY began, name) AS names"),
    )
    return decades.groupBy("era", "house").agg(
        F.sum("monarchs").alias("monarchs"),
        F.min("began").alias("first_reign_start"),
        F.max("ended").alias("last_reign_end"),
        F.expr(
            "listagg(names, ',') WITHIN GROUP (ORDER BY began NULLS LAST) AS succession"
        ),
    )


def validate_monarch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data that flattening would drop from each archive file."""
    return count_flattening_losses(read_table(spark, data_dir, "monarch_files"))


def flatten_keep_childless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's monarch names, keeping one row for each era without houses and house without monarchs."""
    monarchs = explode_monarchs(_read_archive(spark, data_dir), keep_childless=True)
    return monarchs.select(
        *POSITION_COLUMNS, "era", "house", get_string("monarch", "Name").alias("name")
    )


def monarch_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types found in the archive's monarch records."""
    return profile_keys(_read_archive(spark, data_dir))


def monarch_names_as_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nicknames and consorts in the archive, including those beyond the wide table's limit of three."""
    return explode_name_lists(_read_archive(spark, data_dir))


def house_succession_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one succession summary row per era and house in the archive."""
    return summarize_successions(_read_archive(spark, data_dir))


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(
        read_table(spark, data_dir, "monarch_files"),
        "era_doc",
        "era_index",
        NESTED_LISTS,
    )


def _list_offset(key: str) -> Column:
    """Return the number of elements in the ``key`` array that precede the row's chunk of the era."""
    return F.zeroifnull(F.get("skipped", NESTED_LISTS.index(key)))


def _value_as_string(document: str, key: str) -> Column:
    return get_value(document, key, as_type="string")


def _has_value(key: str) -> Column:
    """Check whether the monarch has ``key`` with a value other than JSON null."""
    return F.isnotnull(_value_as_string("monarch", key))
