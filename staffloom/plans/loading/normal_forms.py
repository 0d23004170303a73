"""Normalization of the flat address file and the denormalized order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators.joins import lookup_join
from staffloom.operators.layout import require_same_rows
from staffloom.operators.normalize import extract_lookup_table, rejoin_lookup_table
from staffloom.plans.terms import parse_phone_entries
from staffloom.sources.warehouse import Release, Snapshot, Warehouse

_LOCATION_COLUMNS = ("city", "state")


def normalize_phones(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """First normal form: explode the phone lists into one row per employee and number.

    Publishes and returns ``employee_phones``. A number that is listed under several types keeps the first in
    alphabetical order. Invalid entries go to ``phone_entries_rejected`` with their ``problem``.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    return warehouse.publish(_split_phones).read("employee_phones")


def _split_phones(release: Release) -> None:
    entries = parse_phone_entries(release.read("employee_details"))
    valid = entries.filter(F.col("problem").isNull())
    release.write(
        {
            "employee_phones": valid.groupBy("emp_id", "phone_no").agg(
                F.min("phone_type").alias("phone_type")
            ),
            "phone_entries_rejected": entries.dropna(subset="problem").drop(
                "phone_type", "phone_no"
            ),
        }
    )


def normalize_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Second normal form: move the product name, which depends on only part of a line's key, to a lookup table.

    Publishes and returns ``products``, each with its most frequent name. Also publishes ``order_lines`` without
    the name, and the lines that had a different name as ``order_lines_renamed``, after verifying that the
    decomposition is lossless for all other lines.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    return warehouse.publish(_split_products).read("products")


def _split_products(release: Release) -> None:
    items = release.read("order_items")
    lookup = extract_lookup_table(items, "product_id", ["product_name"])
    release.write(
        {
            "products": lookup.withColumnsRenamed(
                {"variants": "name_variants", "row_count": "line_count"}
            ),
            "order_lines": items.drop("product_name"),
        }
    )
    products = release.read("products").select("product_id", "product_name")
    rejoined = rejoin_lookup_table(items, products, "product_id", ["product_name"])
    release.write({"order_lines_renamed": rejoined.filter("differs").drop("differs")})

    # The restored lines must differ from the originals by exactly the reported name changes.
    renamed = release.read("order_lines_renamed")
    before = renamed.drop("product_name").withColumnRenamed(
        "own_product_name", "product_name"
    )
    restored = lookup_join(release.read("order_lines"), products, "product_id")
    require_same_rows(
        items.unionByName(renamed.drop("own_product_name")),
        restored.unionByName(before),
        "order lines joined back",
    )


def normalize_zip_codes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Third normal form: move city and state, which depend on the zip code, to a lookup table.

    Publishes ``zip_codes``, each with its most frequent location, ``employee_addresses`` without the location, and
    the zip codes with multiple locations as ``zip_codes_ambiguous``. Returns every address joined to the lookup
    table, with ``differs`` set where the resulting location does not match the original.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    warehouse.publish(_split_zip_codes)
    addresses = rejoin_lookup_table(
        _read_addresses(warehouse),
        warehouse.read("zip_codes"),
        "zip_code",
        _LOCATION_COLUMNS,
    )
    return addresses.select(
        "detail_id", "emp_id", "zip_code", *_LOCATION_COLUMNS, "differs"
    )


def _read_addresses(snapshot: Snapshot) -> DataFrame:
    return snapshot.read("employee_details").withColumn("zip_code", F.rtrim("zip_code"))


def _split_zip_codes(release: Release) -> None:
    addresses = _read_addresses(release)
    release.write(
        {
            "zip_codes": extract_lookup_table(addresses, "zip_code", _LOCATION_COLUMNS),
            "employee_addresses": addresses.drop(*_LOCATION_COLUMNS),
        }
    )
    release.write(
        {"zip_codes_ambiguous": release.read("zip_codes").filter(F.col("variants") > 1)}
    )
