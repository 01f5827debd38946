"""User-defined Python rules applied per record, for logic that column expressions cannot express."""

import datetime
import decimal
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epiloom.session import register_module_by_value

register_module_by_value(__name__)

Record = Mapping[str, Any]
Rule = Callable[[Record], Iterable[Record] | None]

_RECORDS_PER_BATCH = 10_000

# Arrow would silently truncate 1.5 to 1 or coerce 5 to a date, so validate the Python types first.
_PYTHON_TYPES = (
    (pa.types.is_boolean, {bool}),
    (pa.types.is_integer, {int}),
    (pa.types.is_floating, {float, int}),
    (pa.types.is_decimal, {decimal.Decimal, int}),
    (pa.types.is_string, {str}),
    (pa.types.is_date, {datetime.date}),
)


def map_records(df: DataFrame, rule: Rule, schema: StructType) -> DataFrame:
    """Flat-map `df` with `rule`, which takes each row as a dict and emits zero or more records.

    Missing fields become null. The job fails on a record with an undeclared field, a type mismatch
    or a null in a required field. Rows are not shuffled, so repartition the input first if it has
    too few partitions.
    """
    map_batches = partial(_apply_rule, rule=rule, schema=to_arrow_schema(schema))
    return df.mapInArrow(map_batches, schema)


def _apply_rule(
    batches: Iterator[pa.RecordBatch], rule: Rule, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    records = chain.from_iterable(map(_iter_records, batches))
    output_records = chain.from_iterable(rule(record) or () for record in records)
    while chunk := list(islice(output_records, _RECORDS_PER_BATCH)):
        if undeclared := set(chain.from_iterable(chunk)).difference(schema.names):
            raise ValueError(
                f"the rule emitted undeclared fields: {sorted(undeclared)}"
            )
        yield pa.record_batch(
            [_build_column(chunk, field) for field in schema], schema=schema
        )


def _iter_records(batch: pa.RecordBatch) -> Iterator[Record]:
    names = batch.schema.names
    return (dict(zip(names, values)) for values in zip(*map(_values, batch.columns)))


def _values(column: pa.Array) -> list[Any]:
    # For these types, converting via pandas gives the same values several times faster.
    if pa.types.is_integer(column.type) or column.type in (pa.string(), pa.date32()):
        return column.to_pandas(integer_object_nulls=True).tolist()
    return column.to_pylist()


def _build_column(records: list[Record], field: pa.Field) -> pa.Array:
    name = field.name
    values = [record.get(name) for record in records]
    actual_types = set(map(type, values))
    if type(None) in actual_types and not field.nullable:
        raise ValueError(f"the rule emitted no value for the required field {name}")
    for matches_type, allowed_types in _PYTHON_TYPES:
        if matches_type(field.type) and (
            invalid_types := actual_types - allowed_types - {type(None)}
        ):
            raise TypeError(
                f"the rule emitted {invalid_types.pop().__name__} for {name} ({field.type})"
            )
    return pa.array(values, field.type)
