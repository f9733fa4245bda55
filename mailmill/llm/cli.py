"""Command-line jobs for the corpus operators: `python -m mailmill.llm <command> --help`.

Inputs are Parquet tables, and each `output` is a new Parquet directory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc

from mailmill.cli import dispatch
from mailmill.llm import decontamination, repeats, simhash
from mailmill.llm.lines import LineIndex
from mailmill.llm.periodic_runs import collapse_periodic_runs
from mailmill.llm.tasks import struct_excluding
from mailmill.llm.token_files import write_token_files
from mailmill.llm.whitening import Whitening

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def collapse_loops(spark: SparkSession, docs: str, output: str, min_words: int = 12):
    """Collapse consecutive repeats of a word sequence into a single occurrence."""
    collapse_periodic_runs(spark.read.parquet(docs), min_words).write.parquet(output)


@command
def index_lines(
    spark: SparkSession,
    docs: str,
    index: str,
    batch: str,
    min_docs: int = 10,
    min_chars: int = 1,
):
    """Index a batch's line counts, unless its name is already indexed, and list superseded index directories."""
    line_index = LineIndex(spark, index, min_docs, min_chars)
    line_index.add(spark.read.parquet(docs), batch)
    return "\n".join(line_index.superseded()) or None


@command
def preview_lines(
    spark: SparkSession, docs: str, index: str, output: str | None = None
):
    """Show the lines that `drop-lines` would remove, most frequent first."""
    lines = LineIndex.open(spark, index).preview(spark.read.parquet(docs))
    return (
        lines.write.parquet(output)
        if output
        else lines.orderBy(desc("n_lines"), "line")
    )


@command
def drop_lines(spark: SparkSession, docs: str, index: str, output: str):
    """Remove boilerplate lines that are frequent in the index, such as menus and footers."""
    df = spark.read.parquet(docs)
    cleaned = LineIndex.open(spark, index).clean(
        df.select("doc_id", "text", struct_excluding(df).alias("row"))
    )
    updated_row = col("row").withField("text", col("kept_text")).alias("row")
    cleaned.select(updated_row).select("row.*").write.parquet(output)


@command
def drop_near_duplicates(
    spark: SparkSession,
    docs: str,
    output: str,
    shingle_words: int = 4,
    max_bits: int = 4,
):
    """Keep one document per near-duplicate cluster, linking SimHash fingerprints within `max_bits` bits."""
    simhash.drop_near_duplicates(
        spark.read.parquet(docs), shingle_words, max_bits
    ).write.parquet(output)


@command
def drop_repeats(spark: SparkSession, docs: str, output: str, min_bytes: int = 100):
    """Deduplicate long passages across the corpus, keeping the first occurrence."""
    repeats.drop_repeats(spark.read.parquet(docs), min_bytes).write.parquet(output)


@command
def drop_contaminated(spark: SparkSession, docs: str, benchmark: str, output: str):
    """Remove documents that contain a passage from a benchmark item."""
    decontamination.drop_contaminated(
        spark.read.parquet(docs), spark.read.parquet(benchmark)
    ).write.parquet(output)


@command
def write_tokens(
    spark: SparkSession,
    docs: str,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = 0,
):
    """Write token IDs to compressed files in a new directory, ordered by document ID."""
    write_token_files(spark.read.parquet(docs), folder, end_id, tokenizer=tokenizer)


@command
def fit_whitening(
    spark: SparkSession,
    vectors: str,
    model: str,
    components: int,
    earlier: str | None = None,
):
    """Fit a whitening transform on the `embedding` column, optionally including an earlier model's statistics."""
    df = spark.read.parquet(vectors)
    fitted = (
        Whitening.load(spark, earlier).refit(df, components)
        if earlier
        else Whitening.fit(df, components)
    )
    fitted.save(spark, model)
    return f"fitted on {fitted.moments.n} vectors; the components explain {fitted.explained.sum():.1%} of the variance"


@command
def whiten(spark: SparkSession, vectors: str, model: str, output: str):
    """Add a `whitened` column using a saved whitening model."""
    Whitening.load(spark, model).transform(spark.read.parquet(vectors)).write.parquet(
        output
    )


def main(argv: Sequence[str] | None = None) -> None:
    dispatch(
        "mailmill.llm",
        "Prepare a text corpus for language-model training.",
        COMMANDS,
        argv,
    )
