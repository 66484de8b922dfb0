"""CSV exports whose damaged records are set aside instead of lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What the reader puts for an empty field without quotes: noncharacters, which Unicode keeps out of
#: exchanged text.
_NULL = "\ufffe\uffff"


#: The whole text of a record that has too few or too many fields.
RECORD = "_record"


def read_csv_text(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The records of CSV files with a header line, every field as its unchanged text, and ``_record``:
    the whole record if its number of fields is wrong, else null.

    Fields may stand in double quotes, with quotes inside them doubled and line breaks kept. An empty
    field is null without quotes and empty text with them. Other names in a header are an error."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, RECORD]])
    options = {
        "header": True, "enforceSchema": False, "multiLine": True, "escape": '"', "nullValue": _NULL, "emptyValue": "",
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD,
    }
    return spark.read.options(**options).schema(schema).csv(path)


def split_by_type(texts: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The whole records whose fields all fit their types, typed; and the others, as text."""
    typed = [F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType) for f in schema]
    fits = F.col(RECORD).isNull()
    for field, value in zip(schema, typed):
        fits &= F.col(field.name).isNull() | value.isNotNull()
    return texts.where(fits).select(*[v.alias(f.name) for f, v in zip(schema, typed)]), texts.where(~fits)
