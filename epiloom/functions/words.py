"""Name tokenization that ignores word order, case, accents and punctuation."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrow_udf,
    lit,
    regexp_extract_all,
)
from pyspark.sql.types import StringType

from epiloom.session import register_module_by_value

register_module_by_value(__name__)


def word_set(name: Column) -> Column:
    """Tokenize a name into sorted, distinct words: "Vélor, South" becomes ["south", "velor"].

    Spark has no Unicode decomposition, so accents are removed in a Python UDF. Apply this to
    distinct names rather than to every feed row.
    """
    normalized = arrow_udf(_normalize_name_batch, StringType())(name)
    return array_sort(array_distinct(regexp_extract_all(normalized, lit(r"\p{L}+"), 0)))


def _normalize_name_batch(names: pa.Array) -> pa.Array:
    return pa.array(
        [name and _normalize_name(name) for name in names.to_pylist()], pa.string()
    )


def _normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    ).lower()
