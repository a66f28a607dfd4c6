"""Column and Arrow UDF helpers for adding results to document DataFrames with any schema."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from footfall.llm.arrays import stretches, unpack_binary
from footfall.llm.memory import release_memory


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in ``names``, matched case-insensitively."""
    excluded = {name.lower() for name in names}
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. In a lambda, Spark would recompute or copy it per element."""
    return F.transform(F.array(value), func)[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same name.

    The struct is expanded with a generator to block predicate pushdown. With a plain projection,
    a later filter on one of the fields would recompute the expensive struct inside the filter.
    """
    expanded = F.inline(F.array(struct_col))
    return df.select(*columns_except(df, df.select(expanded).columns), expanded)


def batched_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = 4 * 2**20,
    bulky: bool = False,
) -> Callable[[Column | str], Column]:
    """Wrap a function over a string or binary array as an Arrow UDF.

    Each call receives at most ``batch_bytes``, or a single oversized value, so memory use does not
    depend on the session's Arrow batch size. Set ``bulky`` to stream large results one slice at a
    time; the trade-off is that an iterator UDF cannot share its Python worker with another UDF.
    """

    def iterator_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in stretches(unpack_binary(batch)[1], batch_bytes):
                yield func(batch[row_slice])
        release_memory()

    def scalar_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(iterator_udf([batch])))

    return F.arrow_udf(iterator_udf if bulky else scalar_udf, result_type)


def struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def arrow_return_type(df: DataFrame, name: str) -> pa.DataType:
    """Return the Arrow type Spark expects back for a column. Input timestamps use another time zone."""
    return to_arrow_type(df.schema[name].dataType)
