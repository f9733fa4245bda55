"""Predefined queries built on the corpus operators.

Each takes `(spark, corpus)`, where `corpus` is a directory of Parquet tables: `documents`
(doc_id, text, ...), `labels` (doc_id, quality), `benchmark` (item_id, text) and `embeddings`
(vec_id, embedding). When an operator returns texts or token ids, its query reports
their sizes and checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    btrim,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    floor,
    format_string,
    least,
    length,
    lit,
    lower,
    lpad,
    nvl,
    posexplode_outer,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from mailmill.functions.vectors import is_finite
from mailmill.llm.arrays import WHITE_SPACE
from mailmill.llm.chat import masked_text, parse_turns
from mailmill.llm.classifier import QualityClassifier
from mailmill.llm.decontamination import find_contamination
from mailmill.llm.license_templates import FAMILY_NAMES
from mailmill.llm.licenses import scan_licenses
from mailmill.llm.lines import drop_common_lines
from mailmill.llm.packing import pack_sequences, explode_sequence_pieces
from mailmill.llm.quality_rules import DecisionList
from mailmill.llm.repeats import find_repeats
from mailmill.llm.simhash import near_duplicate_groups
from mailmill.llm.tasks import select_id_and_text
from mailmill.llm.token_counts import consecutive_sections, count_tokens
from mailmill.llm.token_files import read_token_files, write_token_files
from mailmill.llm.whitening import Whitening
from mailmill.operators.partitioning import estimated_bytes, repartition_if_small
from mailmill.sources.scratch import Workspace, scratch_path

# Tables below this size often have a single row group, which would be read by a single task.
_REPARTITION_THRESHOLD_BYTES = 24 << 20


def read_corpus_table(spark: SparkSession, corpus: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{table_name}.parquet")


def quality_labels(spark: SparkSession, corpus: str) -> DataFrame:
    return read_corpus_table(spark, corpus, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    docs = read_corpus_table(spark, corpus, "documents")
    return (
        repartition_if_small(select_id_and_text(docs), "doc_id")
        if estimated_bytes(docs) < _REPARTITION_THRESHOLD_BYTES
        else select_id_and_text(docs)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its near-duplicate group, linked by Hamming distance <= 4."""
    groups_df = near_duplicate_groups(
        read_documents(spark, corpus), shingle_words=4, max_bits=4
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute checksums of the turns and loss-span text parsed from the output of `format_conversations`.

    Each checksum covers a whole conversation, so its segments are concatenated first. Compare the results
    with checksums of the source rows to verify that formatting is lossless.
    """
    turns_df = formatted_df.withColumn("turns", parse_turns(col("text")))
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    segment_loss_text = masked_text(col("text"), col("loss_spans"))
    segment_struct = struct(
        "segment",
        array_join(lines, "").alias("lines"),
        segment_loss_text.alias("trained"),
    )
    conversations_df = turns_df.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("text")).alias("formatted_chars"),
        F.sum(size("attachments")).alias("n_attachments"),
        sort_array(collect_list(segment_struct)).alias("segments"),
    )
    loss_text = array_join("segments.trained", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("segments.lines", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
    )


def tokens_by_section(spark: SparkSession, corpus: str) -> DataFrame:
    """Count the tokens in each document's first line, body and last line.

    The first and last lines hold page headers and footers, so this shows their share of the token budget.
    """
    text_len = length("text")
    first_line_len = least(length(substring_index("text", "\n", 1)) + 1, text_len)
    last_line_len = least(
        length(substring_index("text", "\n", -1)), text_len - first_line_len
    )
    lengths = {
        "first_line": first_line_len,
        "body": text_len - first_line_len - last_line_len,
        "last_line": last_line_len,
    }
    counts_df = count_tokens(
        read_documents(spark, corpus), consecutive_sections(lengths), rule="middle"
    )
    section_cols = [
        col("sections")[i]["tokens"].cast("long").alias(f"{name}_tokens")
        for i, name in enumerate(lengths)
    ]
    return counts_df.select(
        "doc_id",
        "n_tokens",
        *section_cols,
        _array_sum(col("sections.crossing")).alias("n_crossings"),
    )


def repeated_bytes(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and checksum the remainder."""
    return find_repeats(
        read_corpus_table(spark, corpus, "documents").select("doc_id", "text"),
        min_bytes=100,
    ).select(
        "doc_id",
        "n_bytes",
        _array_sum(col("removed.length")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position, token ids and checksum."""
    pieces_df = explode_sequence_pieces(pack_sequences(docs, capacity=2048, end_id=1))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packing_layout(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the position of every document piece in the packed corpus."""
    return packed_pieces(read_corpus_table(spark, corpus, "documents")).drop(
        "token_ids"
    )


def token_file_contents(spark: SparkSession, corpus: str) -> DataFrame:
    """Write the corpus as token files, then read them back and list the documents."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, corpus, "documents"), output_dir, end_id=0
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality. A quarter of the ids are held out of training for evaluation."""
    docs = read_documents(spark, corpus)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = QualityClassifier.fit(docs, quality_labels(spark, corpus).filter(~held_out))
    return model.score(docs, threshold=0.7).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched items and minimum edit distance."""
    contamination_df = find_contamination(
        read_documents(spark, corpus), read_corpus_table(spark, corpus, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        array_join("matches.item_id", ",").alias("items"),
        array_min("matches.edits").alias("fewest_edits"),
        array_join("short_matches", ",").alias("short_items"),
    )


def license_mentions(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the licenses found in each document. The base columns cover only the plain names of four license families."""
    licenses_df = scan_licenses(read_documents(spark, corpus))
    licenses_df = licenses_df.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(FAMILY_NAMES))
    )
    return licenses_df.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and the rules learned from the labels."""
    docs = read_documents(spark, corpus)
    evaluated_df = DecisionList.fit(docs, quality_labels(spark, corpus)).judge(docs)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def run_digests(runs_df: DataFrame) -> DataFrame:
    """Summarize `find_periodic_runs` output per document: the longest run and checksums of all runs and retained words.

    Ties for the longest run are broken by earliest start, then shortest period.
    """
    ranked_runs = transform(
        "runs", lambda run: struct((-run.length).alias("rank"), run.alias("run"))
    )
    serialized_runs = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    normalized_text = regexp_replace(
        btrim("collapsed", lit(WHITE_SPACE.decode())), r"\s{2,}|[\t-\r]", " "
    )
    return runs_df.withColumn("longest", array_min(ranked_runs)["run"]).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(serialized_runs, ""), 256).alias("runs_sha256"),
        sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def whitened_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the first four whitened components of each finite vector, with their explained variance.

    Values are quantized by flooring to steps of 1/256, and the vectors are deduplicated before fitting so
    that duplicates don't bias the components. `deviation` is n squared times a vector's squared distance
    from the mean, as an exact integer; it is null on 64-bit overflow.
    """
    valid_df = read_corpus_table(spark, corpus, "embeddings").filter(
        is_finite(col("embedding"))
    )
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors_df = valid_df.select("vec_id", quantized.alias("embedding"))
    with Workspace(spark) as workspace:
        distinct_df = workspace.stage(vectors_df.select("embedding").distinct())
        whitening = Whitening.fit(distinct_df, n_components=4)
        identity_error = whitening.identity_error(distinct_df)

    n = lit(whitening.moments.n).cast("long")
    sums = lit(whitening.moments.sums.tolist()).try_cast("array<long>")
    scaled_diffs = zip_with(
        "embedding",
        sums,
        lambda x, total: try_subtract(try_multiply(n, nvl(x, lit(0))), total),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    whitened_df = whitening.transform(vectors_df).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    # A non-outer explode would add a filter on the array, causing it to be computed twice.
    components_df = whitened_df.select(
        "vec_id", "deviation", posexplode_outer("whitened")
    ).filter("pos is not null")
    return components_df.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(whitening.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(identity_error).alias("identity_error"),
    )


def common_line_removal(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's lines that appear in ten or more documents, and checksum the remaining lines."""
    cleaned_df = drop_common_lines(
        read_documents(spark, corpus), min_docs=10, min_chars=1
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


UNCOMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, line, place,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))
), common AS (
    SELECT key, true AS is_common FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(is_common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_common IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key)
GROUP BY doc_id
"""
