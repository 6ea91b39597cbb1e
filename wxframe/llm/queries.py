"""Jobs over the text tables (documents, pages, conversations, benchmark,
labels) in ``data_dir``, one function per operator."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm import bpe, chat, codebooks, contamination, html, language, licenses, pii, quality, repeats, simhash, urls
from wxframe.sources.tables import read_table


# Words in host names that mark a page as unwanted; they label the URLs that the
# trained filter learns from.
UNWANTED_HOSTS = ("casino", "bets", "pills", "adult", "spam", "ads")
MAX_BROADCAST_LABELS = 100_000
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that an earlier document (or place) holds too."""
    return repeats.repeated_spans(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return html.extract(pages, html.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word
    shingles, three bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", simhash.hex_digits("fingerprint").alias("fingerprint"), F.col("component").alias("component_id"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` and digest what reads back from the result:
    all turns, and the text under the loss mask."""
    formatted = chat.format_conversations(conversations)
    turns = chat.read_turns(F.col("formatted"))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = chat.read_loss_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in every document."""
    found = licenses.scan(read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("n_places", "n_base")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality.score(docs, quality.train(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and digest ids and text."""
    path = tokenizer or bpe.default_tokenizer()
    decoded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def anonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return pii.anonymise(read_table(spark, data_dir, "documents"), pii.configured_key(spark)).select("doc_id", "text", "lang", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL: by rule, else by the trained filter."""
    pages = read_table(spark, data_dir, "pages")
    known = urls.host_of(F.col("url")).rlike(rf"(^|[.-])({'|'.join(UNWANTED_HOSTS)})([.-]|$)")
    model = urls.train(pages.select("url", known.cast("int").alias("bad")))
    return urls.judge(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"), model)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and the item."""
    return contamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error summed per label, and a
    digest of the codebooks."""
    coded, books = codebooks.compress(read_table(spark, data_dir, "embeddings"))
    coded = coded.checkpoint()
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    few = per_label.count() <= MAX_BROADCAST_LABELS
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(F.broadcast(per_label) if few else per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; the rest
    is marked as held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
