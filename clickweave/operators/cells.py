"""A wide-column cell store as a table of
``row_key, family, qualifier, value, version`` rows.

Only the greatest version of each (row_key, family, qualifier) is visible; a
delete removes every version of a cell; a missing cell reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["value", "version"]


def visible_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell (partial max per task first)."""
    newest = F.max(F.struct("version", "value")).alias("_v")
    return (cells.groupBy(*CELL_KEY).agg(newest)
            .select(*CELL_KEY, F.col("_v.value").alias("value"), F.col("_v.version").alias("version")))


def scan_cells(cells: DataFrame, family: str, columns: dict[str, str]) -> DataFrame:
    """One typed row per row key having any of the chosen cells of
    ``family``; ``columns`` maps qualifier to type (``string`` or an
    integer type, non-integers giving null). One grouping by row key picks
    the newest version of each chosen cell."""
    from clickweave.functions.text import int_or_null

    chosen = cells.where((F.col("family") == family) & F.col("qualifier").isin(list(columns)))
    newest = [F.max(F.when(F.col("qualifier") == q, F.struct("version", "value"))).alias(q)
              for q in columns]
    rows = chosen.groupBy("row_key").agg(*newest)
    typed = [F.col(f"{q}.value").alias(q) if t == "string" else
             int_or_null(F.col(f"{q}.value"), t).alias(q) for q, t in columns.items()]
    return rows.select("row_key", *typed)


def get_cells(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Visible cells of the requested row keys; unknown keys give nothing."""
    wanted = cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    return visible_cells(wanted)


def delete_cells(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """The store without every version of the target cells; the other cells
    of the same rows remain."""
    return cells.join(targets.select(*CELL_KEY).distinct(), CELL_KEY, "left_anti")


def put_cells(rows: DataFrame, row_key: str, family: str, fields: list[str],
              version: str) -> DataFrame:
    """Each non-null field of each row as a cell ``row_key, family,
    qualifier, value, version`` (values as text). Repeated rows repeat cells."""
    stacked = rows.select(
        F.col(row_key).cast("string").alias("row_key"), F.col(version).alias("version"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("qualifier"),
                                     F.col(f).cast("string").alias("value")) for f in fields]))
        .alias("_cell"))
    return (stacked.where(F.col("_cell.value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "_cell.qualifier", "_cell.value",
                    "version"))


def people_in_cells(cells: DataFrame) -> DataFrame:
    """``id, name, age, country`` documents kept as cells; of row keys that share an
    id the greatest counts, and rows without an id are left out."""
    from clickweave.functions.text import int_or_null

    places = {"id": ("basic", "id"), "name": ("basic", "name"), "age": ("basic", "age"), "country": ("extra", "city")}
    newest = [F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.struct("version", "value")))
              .getField("value").alias(name) for name, (family, qualifier) in places.items()]
    rows = cells.groupBy("row_key").agg(*newest).select(
        "row_key", int_or_null(F.trim("id")).alias("id"), "name", int_or_null(F.trim("age"), "int").alias("age"), "country")
    return (rows.where("id IS NOT NULL").groupBy("id")
            .agg(F.max(F.struct("row_key", "name", "age", "country")).alias("doc"))
            .select("id", "doc.name", "doc.age", "doc.country"))
