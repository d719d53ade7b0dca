"""LIBSVM text: parsing delivered lines, and reading and writing LIBSVM files.

Lines arrive as rows of ``svm_lines`` (dataset, file_name, line_no, line_id,
line, loaded_at), several copies of a line being possible.  ``parse_lines``
turns each distinct line key into one labelled sparse sample, or into a
quarantined row that names the first rule the line breaks.  All of it is
built-in Spark SQL: splitting, regular expressions and higher-order array
functions, so parsing stays in the JVM and scales with the number of lines.

Rules, checked in this order; the first that fails is the ``error``:

* ``label``  -- the first token is not a finite number;
* ``index``  -- a feature token has no ``:`` or its index is not an integer >= 1;
* ``order``  -- indices are not strictly ascending;
* ``value``  -- a value is not a finite number;
* ``width``  -- an index exceeds the dataset's declared ``num_features``, or what a
  vector can hold where none is declared.

Blank lines and ``#`` comments (after trimming spaces, tabs and carriage
returns) are skipped.  Indices become 0-based; explicit zeros are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.vectors import sparse_storage
from fitloom.operators.tables import write_and_read
from fitloom.session import run_folder
from fitloom.sources.tables import read_table

# A finite decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent.  'nan', 'inf' and empty text do not match.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NUMBER_PATTERN = "^" + NUMBER
# How a token with a whole number as its index begins, and one that has a number as its value.
INDEX_PATTERN, VALUE_PATTERN = "^[0-9]+:", "^[^:]*:" + NUMBER
# The greatest index that a vector can hold, and what stands for indices of more than 64 bits.
MAX_INDEX, HUGE_INDEX = 2147483647, 2**63 - 1

PARSED_COLUMNS = [
    "sample_id", "dataset", "file_name", "line_no", "valid", "error",
    "label", "width", "indices", "values",
]


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def distinct_line_keys(lines: DataFrame) -> DataFrame:
    """One row per (dataset, file_name, line_no): the smallest line_id among the
    key's copies and the text of that copy.  Copies are combined map-side
    before the shuffle, so repeated deliveries cost little."""
    best = F.min(F.struct("line_id", "line")).alias("_first")
    return lines.groupBy("dataset", "file_name", "line_no").agg(best).select(
        "dataset", "file_name", "line_no",
        F.col("_first.line_id").alias("sample_id"), F.col("_first.line").alias("line"),
    )


def trimmed_line(line_col: str = "line"):
    return F.regexp_replace(F.col(line_col), r"^[ \t\r]+|[ \t\r]+$", "")


def is_skipped(trimmed):
    """Whether a trimmed line is blank or a comment, in one look at its start."""
    return trimmed.rlike(r"^(#|\z)")


def _index(token):
    """The index of an ``index:value`` token, null where it is not a whole number."""
    digits = F.substring_index(token, ":", 1)
    return F.when(token.rlike(INDEX_PATTERN), F.coalesce(digits.try_cast("bigint"), F.lit(HUGE_INDEX)))


def _value(token):
    """The value of an ``index:value`` token, null where it is not a decimal number."""
    return F.when(token.rlike(VALUE_PATTERN), F.substring_index(token, ":", -1).try_cast("double"))


def materialize(df: DataFrame, **columns) -> DataFrame:
    """Add columns computed exactly once per row.

    The columns are produced by a generator (``inline`` of a one-element
    array), which the optimizer neither inlines into later expressions nor
    lets filters pass.  Without it, a filter on a parsed column is pushed
    below the parse and repeats the token-level work, and every expression
    that mentions an intermediate column copies its whole definition.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def parse_tokens(keyed: DataFrame, declared_col: str = "num_features") -> DataFrame:
    """Parse the ``line`` column of non-skipped rows.

    ``keyed`` must carry ``line`` and ``declared_col`` (the declared width, or
    null).  Adds ``valid``, ``error``, ``label``, ``indices``, ``values`` and
    ``max_index`` (the largest 1-based index of a valid line).

    Tokens are split once, and every index and value is read once; each step
    is materialised before the next uses it.
    """
    declared = F.col(declared_col)
    step = materialize(keyed, _toks=F.split(trimmed_line(), r"[ \t]+"))
    toks = F.col("_toks")
    features = F.slice(toks, 2, F.size(toks) - 1)
    step = materialize(
        step,
        _label_txt=F.element_at(toks, 1),
        _indices=F.transform(features, _index),
        _values=F.transform(features, _value),
    )
    step = materialize(
        step,
        _label=F.col("_label_txt").try_cast("double"),
        # Null once an index is missing, 0 or not above the one before it.
        _last=F.aggregate("_indices", F.lit(0).cast("bigint"), lambda last, i: F.when(i > last, i)),
    )
    label_ok = F.coalesce(F.col("_label_txt").rlike(NUMBER_PATTERN) & _finite(F.col("_label")), F.lit(False))
    indices_ok = F.coalesce(F.forall("_indices", lambda i: i >= 1), F.lit(False))
    values_ok = F.coalesce(F.forall("_values", lambda v: F.abs(v) < float("inf")), F.lit(False))
    last = F.col("_last")
    # The first failed rule, in the order label, index, order, value, width.
    error = (F.when(~label_ok, F.lit("label"))
             .when(last.isNull(), F.when(indices_ok, F.lit("order")).otherwise(F.lit("index")))
             .when(~values_ok, F.lit("value"))
             .when(last > F.coalesce(declared, F.lit(MAX_INDEX)), F.lit("width")))
    step = materialize(step, error=error)
    ok = F.col("error").isNull()
    return step.select(
        *[c for c in keyed.columns if c != "line"],
        ok.alias("valid"), "error",
        F.when(ok, F.col("_label")).alias("label"),
        F.when(ok, F.transform("_indices", lambda i: (i - 1).cast("int"))).alias("indices"),
        F.when(ok, F.col("_values")).alias("values"),
        F.when(ok, last).cast("int").alias("max_index"),
    )


def parse_keys(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One parsed row per non-skipped line key, with the dataset's declared
    ``num_features`` and the largest 1-based index of a valid line.

    ``catalog`` has one row per dataset, a size fixed by the catalogue rather
    than by the data, and is broadcast.
    """
    keyed = distinct_line_keys(lines)
    keyed = keyed.where(~is_skipped(trimmed_line()))
    decl = catalog.select("dataset", F.col("num_features").cast("int").alias("num_features"))
    return parse_tokens(keyed.join(F.broadcast(decl), "dataset", "left"))


def with_width(parsed: DataFrame, width_from_data: bool = True) -> DataFrame:
    """The rows of ``parse_keys`` with ``width``: the declared one or, for an
    undeclared dataset, the largest index over its valid lines when
    ``width_from_data``, else null."""
    width = F.col("num_features")
    if width_from_data:
        widths = parsed.where("valid").groupBy("dataset").agg(F.max("max_index").alias("_data_width"))
        parsed = parsed.join(F.broadcast(widths), "dataset", "left")
        width = F.coalesce(width, F.col("_data_width"))
    return parsed.select(
        "sample_id", "dataset", "file_name", "line_no", "valid", "error", "label",
        width.cast("int").alias("width"), "indices", "values",
    )


def parse_lines(lines: DataFrame, catalog: DataFrame, width_from_data: bool = True) -> DataFrame:
    """Parse delivered lines into one row per non-skipped line key, see ``with_width``."""
    return with_width(parse_keys(lines, catalog), width_from_data)


def read_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "svm_datasets")


def read_lines(spark: SparkSession, base: str, datasets: Sequence[str] | None = None) -> DataFrame:
    lines = read_table(spark, base, "svm_lines", ["line_id", "dataset", "file_name", "line_no", "line"])
    if datasets:
        lines = lines.where(F.col("dataset").isin(list(datasets)))
    return lines


def parsed_samples(spark: SparkSession, base: str, datasets: Sequence[str] | None = None) -> DataFrame:
    """Every non-skipped line key of the chosen datasets, parsed and validated.

    The text is parsed once and the result stored below the shared folder, so
    whatever a job derives from it starts from numbers."""
    catalog = read_catalog(spark, base)
    if datasets:
        catalog = catalog.where(F.col("dataset").isin(list(datasets)))
    parsed = parse_keys(read_lines(spark, base, datasets), catalog)
    return with_width(write_and_read(parsed, f"{run_folder(spark, 'parsed_samples')}/parsed"))


def valid_samples(spark: SparkSession, base: str, datasets: Sequence[str] | None = None) -> DataFrame:
    return parsed_samples(spark, base, datasets).where("valid")


def with_features(samples: DataFrame) -> DataFrame:
    """Add ``features``: what a sparse vector of ``width`` slots is stored as.
    Written and read back under ``vector_schema``, it is a vector."""
    return samples.withColumn("features", sparse_storage("width", "indices", "values"))


def write_libsvm(samples: DataFrame, path: str) -> None:
    """Write (label, features) rows as LIBSVM text files with Spark's writer."""
    samples.select("label", "features").write.format("libsvm").save(path)


def write_libsvm_text(samples: DataFrame, path: str) -> None:
    """Write (label, indices, values) rows as LIBSVM text files.  Explicit zeros
    are written too, unlike by Spark's LIBSVM writer."""
    entries = F.transform(F.arrays_zip("indices", "values"), lambda e: F.concat_ws(
        ":", (e["indices"] + 1).cast("string"), e["values"].cast("string")))
    samples.select(F.concat_ws(" ", F.col("label").cast("string"), entries).alias("value")).write.text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read LIBSVM files as (label double, features vector).  Passing the width
    skips the extra pass Spark otherwise makes to find it."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", int(num_features))
    return reader.load(path)
