"""Predefined queries over a corpus directory, each taking `(spark, data_dir)`.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding, label). Queries that can be expressed in SQL
have a DuckDB reference query in an adjacent constant, which the tests use to validate their results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from tablewright.llm.collocations import select_top_collocations, mine_collocations
from tablewright.llm.corpus import in_fold, read_table
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.hard_negatives import mine_hard_negatives
from tablewright.llm.language_model import score_likelihood, train_language_model
from tablewright.llm.lexicon import Lexicon
from tablewright.llm.line_rules import STATISTICS, judge_documents
from tablewright.llm.near_duplicates import Similarity, near_duplicate_groups
from tablewright.llm.packing import chunk_documents, pack
from tablewright.llm.quality_model import fit_quality_model, score_quality
from tablewright.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tablewright.llm.token_files import TokenFiles
from tablewright.llm.tokenizing import TokenizerFile
from tablewright.llm.toxicity import THRESHOLD, learn_lexicon, score_toxicity
from tablewright.sources.scratch import new_output_folder

# Files in the tokenizer directory used for sequence packing and for token ID storage.
PACKING_TOKENIZER = "word_bpe_49k.json"
STORAGE_TOKENIZER = "byte_bpe_50k.json"

# (number of folds, held-out fold) for each model.
TOXICITY_FOLD = (4, 2)
QUALITY_FOLD = (3, 1)
LIKELIHOOD_FOLD = (10, 0)

IS_ANCHOR = "vec_id % 100 = 0"


def corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the corpus labels, excluding the held-out fold."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_FOLD)
    )
    return learn_lexicon(read_table(spark, data_dir, "documents"), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of lexicon training."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), corpus_lexicon(spark, data_dir)
    )
    return _predictions(scored_df, in_fold(*TOXICITY_FOLD), THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and `n_chars`, and flag whether its label was held out."""
    docs_df = read_table(spark, data_dir, "documents")
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_FOLD)
    )
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, train_labels_df, metadata=["n_chars"])
    )
    return _predictions(scored_df, in_fold(*QUALITY_FOLD), 0.5)


def _predictions(
    scored_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.8 on 4-word shingles."""
    components_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Similarity(shingle_words=4)
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "kept")


_LOWERED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 80 * (a.size + b.size - shared.size)),
reachable AS (
    SELECT one, other FROM links
    UNION SELECT reachable.one, links.other FROM reachable JOIN links ON links.one = reachable.other),
components AS (SELECT one AS doc_id, min(other) AS least_id FROM reachable GROUP BY one)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(least_id, doc_id) AS component_id,
       doc_id = coalesce(least_id, doc_id) AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components USING (doc_id)
"""


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability under an RNN and a unigram baseline trained on 90% of the corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_language_model(docs_df.filter(~in_fold(*LIKELIHOOD_FOLD)))
    return score_likelihood(docs_df, model).select(
        "doc_id",
        in_fold(*LIKELIHOOD_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position and token ID checksum."""
    chunks_df = chunk_documents(
        read_table(spark, data_dir, "documents"), TokenizerFile.load(PACKING_TOKENIZER)
    )
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back to report each document's location, length and checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    token_files = TokenFiles.write(
        docs_df,
        TokenizerFile.load(STORAGE_TOKENIZER),
        new_output_folder(spark, "tokens"),
    )
    return token_files.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, filter result and word count after removing per-source boilerplate lines."""
    evaluated_df = judge_documents(read_table(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed_lines")
    return evaluated_df.select(
        "doc_id", *STATISTICS, "base_failed", "kept", n_removed, "n_words_left"
    )


LINE_RULE_VERDICTS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, text AS content, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           regexp_replace(regexp_replace(lower(line), '[0-9]', '0', 'g'),
                          '[\x00-\x2F\x3A-\x60\x7B-\x7F]', '', 'g') AS form
    FROM (SELECT doc, source, md5(content) AS content, unnest(string_split(body, chr(10))) AS line FROM docs)),
hosts AS (SELECT source, count(DISTINCT [content]) AS size FROM docs GROUP BY source),
frequent AS (
    SELECT hosts.source, form FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
    WHERE form != '' GROUP BY hosts.source, form, size
    HAVING count(DISTINCT content) > 50 OR count(DISTINCT content) >= 5 AND 100 * count(DISTINCT content) > 2 * size),
by_lines AS (
    SELECT doc, count(*) - count(DISTINCT line) AS n_dup_lines, count(frequent.form) AS n_removed_lines,
           sum(n_words) FILTER (frequent.form IS NULL) AS n_words_left
    FROM lines LEFT JOIN frequent ON lines.source IS NOT DISTINCT FROM frequent.source AND lines.form = frequent.form
    WHERE n_words > 0 GROUP BY doc),
windows AS (
    SELECT doc, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM docs),
by_windows AS (
    SELECT doc, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT doc, unnest([place, place + 1, place + 2]) AS word
          FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc, three) > 1))
    GROUP BY doc),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(n_words_left, 0)::BIGINT AS n_words_left
    FROM docs LEFT JOIN by_lines USING (doc) LEFT JOIN by_windows USING (doc))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND n_words_left >= 25 AND 100 * n_words_left >= 25 * n_words AS kept,
       n_removed_lines, n_words_left
FROM measured
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark passages, and a digest of matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
item_windows AS (
    SELECT item, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0),
doc_windows AS (
    SELECT doc, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM (SELECT doc, words, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM docs)),
hits AS (
    SELECT doc, item, unnest(range(place, place + size)) AS word
    FROM doc_windows JOIN item_windows USING (size, passage)),
found AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hits GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, found.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN found ON docs.doc = found.doc
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets as `spans`, with counts and a digest of those found by pattern alone."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    secrets = col("secrets")
    pattern_matches = F.filter(secrets, lambda span: ~span.confirmed)
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_matches, SECRET_PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        (size(secrets) - size(pattern_matches)).cast("long").alias("n_confirmed"),
    )


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for five hard negatives for each of five positives per anchor (every 100th embedding)."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), expr(IS_ANCHOR)
    )


HARD_NEGATIVE_TRIPLES_SQL = """
WITH points AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same,
           list_dot_product(a.vector, b.vector)::BIGINT AS score
    FROM points a JOIN points b ON a.vec_id != b.vec_id WHERE a.vec_id % 100 = 0),
positives AS (
    SELECT * FROM scores WHERE same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score QUALIFY rank <= 5
"""


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language, with phrase count `a`, part counts `l`/`r` and word total `n`."""
    top_df = select_top_collocations(
        mine_collocations(read_table(spark, data_dir, "documents")), 2000
    )
    count_exprs = "count AS a", "left_count AS l", "right_count AS r", "n_words AS n"
    return top_df.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_extract_all({_LOWERED_TEXT}, '[^.,;:!?\x0A-\x0D]+')) AS piece FROM documents)),
counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS a
    FROM (SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
          FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces))
    GROUP BY ALL),
cuts AS (SELECT *, unnest(range(1, len(phrase))) AS k FROM counts WHERE a >= 10),
scored AS (
    SELECT c.lang, c.phrase, c.a, l.a AS l, r.a AS r, (1000000::HUGEINT * c.a * c.a // (l.a::HUGEINT * r.a)) AS score
    FROM cuts c JOIN counts l ON l.lang = c.lang AND l.phrase = c.phrase[:k]
                JOIN counts r ON r.lang = c.lang AND r.phrase = c.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1),
enclosed AS (SELECT lang, a, unnest([phrase[:2], phrase[2:]]) AS part FROM scored WHERE len(phrase) = 3),
standing AS (
    SELECT s.* REPLACE (array_to_string(phrase, ' ') AS phrase)
    FROM scored s ANTI JOIN enclosed e ON e.lang = s.lang AND e.part = s.phrase AND 100 * e.a >= 50 * s.a)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n,
       score::BIGINT AS score
FROM standing JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
