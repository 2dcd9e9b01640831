"""The operators applied to stored tables, each over all rows and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import spans
from fleetspark.llm.bpe import Bpe, decode, encode, ids_digest
from fleetspark.llm.centroids import cluster_vectors
from fleetspark.llm.chat import format_chats, read_chats
from fleetspark.llm.fingerprints import RADIUS, as_hex, find_near, fingerprints, likeness
from fleetspark.llm.hard_negatives import mine_hard_negatives
from fleetspark.llm.line_templates import drop_repeated_lines
from fleetspark.llm.near_duplicates import near_duplicates
from fleetspark.llm.packing import cut_into_pieces, pack
from fleetspark.llm.personal_data import BASE_KINDS as PERSONAL_KINDS
from fleetspark.llm.personal_data import find_personal_data
from fleetspark.llm.quality import MAX_TRAINING_DOCUMENTS, LineCrf, fit_quality, score_quality
from fleetspark.llm.secret_scan import BASE_KINDS as SECRET_KINDS
from fleetspark.llm.secret_scan import find_secrets
from fleetspark.llm.top_k import top_k
from fleetspark.llm.url_filter import Rule, filter_urls, look_up
from fleetspark.session import checkpoint_root
from fleetspark.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
# Documents from this score on count as good.
GOOD_FROM = 0.3
SEQUENCE_TOKENS = 2048
# Embedding components are searched as whole 64ths.
VECTOR_STEPS = 64
CLUSTER_STEPS, CLUSTER_COMPONENTS = 1024, 64
NEGATIVE_STEPS = 256
# Parts of the web that are always or never taken.
URL_RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
             Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))
# Characters that HTML writes as entities; the ampersand comes last.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#x27;": "'", "&#39;": "'", "&amp;": "&"}


def vocabulary(folder: str | None = None) -> Bpe:
    """The byte-level vocabulary in ``folder``, which TOKENIZER_DIR names by default."""
    return Bpe.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with the lines gone that an earlier document has too."""
    return drop_repeated_lines(read_table(spark, root, "documents"))


def compare_edits(edits: DataFrame) -> DataFrame:
    """How alike each text's fingerprint is to that of its edited text and of the next document.

    ``edits`` has doc_id, text, edited and next_id.  ``near_documents`` counts,
    for every 50th id, the other documents within the search radius; it is NULL
    for the others.
    """
    checkpoint_root(edits.sparkSession)
    text, edited = F.coalesce("text", F.lit("")), F.coalesce("edited", F.lit(""))
    versions = [F.struct(F.lit(is_edit).alias("is_edit"), version.alias("text"), digest.alias("edited_sha256"))
                for is_edit, version, digest in ((False, text, F.lit("")), (True, edited, F.sha2(edited, 256)))]
    both = (edits.select("doc_id", "next_id", F.inline(F.array(*versions)))
            .withColumn("n_chars", F.length("text").cast("bigint")))
    prints = fingerprints(both).checkpoint()
    own = prints.filter("not is_edit").select("doc_id", "next_id", "n_chars", "fingerprint")
    changed = prints.filter("is_edit").select("doc_id", "edited_sha256", F.col("fingerprint").alias("changed"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("following"))
    amounts = own.groupBy("fingerprint").count()
    asked = own.filter("doc_id % 50 = 0")
    near = (find_near(asked.select("fingerprint"), own.select("fingerprint"), radius=RADIUS)
            .join(amounts.withColumnRenamed("fingerprint", "found"), "found")
            .groupBy(F.col("query").alias("fingerprint")).agg((F.sum("count") - 1).alias("near_documents")))
    counted = asked.join(near, "fingerprint").select("doc_id", "near_documents")
    return (own.join(changed, "doc_id").join(following, "next_id").join(counted, "doc_id", "left")
            .select("doc_id", "n_chars", "edited_sha256", as_hex(F.col("fingerprint")).alias("fingerprint"),
                    as_hex(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("fingerprint"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("following")).alias("near_next"), "near_documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=3, radius=3)


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, root: str) -> LineCrf:
    """Learn from a sample of the labelled documents that are not held out."""
    sample = (read_table(spark, root, "labels").filter(F.col("quality").isin(0, 1) & ~held_out())
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
              .limit(MAX_TRAINING_DOCUMENTS))
    texts = read_table(spark, root, "documents").select("doc_id", "text")
    return fit_quality(texts.join(F.broadcast(sample), "doc_id").limit(MAX_TRAINING_DOCUMENTS))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document and tell the good ones from the bad."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return score_quality(docs, quality_model(spark, root)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    bpe = vocabulary()
    ids = encode(read_table(spark, root, "documents").select("doc_id", "text"), bpe).drop("text")
    return decode(ids, bpe).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document: counts by kind and where it stands."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(spans.count("spans", kind).alias(f"n_{kind}") for kind in PERSONAL_KINDS),
                        F.sha2(spans.listed("spans", PERSONAL_KINDS), 256).alias("base_sha256"),
                        spans.listed("spans").alias("spans"))


def packed(docs: DataFrame, bpe: Bpe) -> DataFrame:
    """Cut documents (doc_id, text) into pieces and place each in a sequence."""
    pieces = cut_into_pieces(docs.select("doc_id", "text"), bpe, limit=SEQUENCE_TOKENS)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), ["doc_id", "piece"], limit=SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into as few training sequences as best fit finds."""
    return packed(read_table(spark, root, "documents"), vocabulary())


def check_chats(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and sum up what reads back from the tokens."""
    bpe = vocabulary()
    said = read_chats(format_chats(turns, bpe), bpe)
    told = F.array_join(F.transform("chat.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("chat.trained", "")
    return said.select(
        "conv_id", F.size("chat.turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("chat.formatted").cast("bigint").alias("formatted_chars"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th embedding."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_STEPS))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, root, "embeddings").filter(F.col("embedding").isNotNull() & finite)
    return top_k(vectors.select("vec_id", whole.alias("vector")), "vec_id % 20 = 0", k=20)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: counts by kind and where they stand."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(spans.count("spans", kind).alias(f"n_{kind}") for kind in SECRET_KINDS),
                        F.sha2(spans.listed("spans", SECRET_KINDS), 256).alias("base_sha256"),
                        spans.listed("spans").alias("spans"))


def whole_vectors(table: DataFrame, steps: int) -> DataFrame:
    """Replace ``embedding`` by ``vector``, its components in whole ``steps`` to the unit.

    Rows whose embedding is NULL or holds a NULL or non-finite component are left out.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.filter(F.col("embedding").isNotNull() & finite)
            .withColumn("vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))).drop("embedding"))


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding after ten rounds with eight centroids."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"), CLUSTER_STEPS)
    return cluster_vectors(vectors.filter(F.size("vector") == CLUSTER_COMPONENTS), count=8, rounds=10, seed=3)


def hard_negatives(labelled: DataFrame) -> DataFrame:
    """Hard negatives for every 50th of the labelled embeddings (vec_id, embedding, label)."""
    return mine_hard_negatives(whole_vectors(labelled, NEGATIVE_STEPS), "vec_id % 50 = 0", positives=5, negatives=3,
                               least=50, most=95)


def article_text(html: Column) -> Column:
    """The text of a page's article without its headline, mark-up and white space."""
    article = F.regexp_extract(html, r"(?s)<article>(.*)</article>", 1)
    text = F.regexp_replace(F.regexp_replace(article, r"(?s)<h1>.*?</h1>", ""), r"<[^>]*>|\s+", "")
    for entity, letter in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(letter))
    return text


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """(url, good) of the pages whose article is a labelled document.

    Good ones are labelled so in quality and not toxic.  Of copies with several
    labels the worst counts.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = read_table(spark, root, "labels").select("doc_id", good.alias("good"))
    texts = read_table(spark, root, "documents").select("doc_id", F.md5(F.regexp_replace("text", r"\s+", "")).alias("digest"))
    known = texts.join(labels, "doc_id").groupBy("digest").agg(F.min("good").alias("good"))
    pages = read_table(spark, root, "pages").select("url", F.md5(article_text(F.col("html"))).alias("digest"))
    return look_up(pages, known, "digest").filter("good is not null").select("url", "good")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether to take each page's URL, by the rules or else by the reputation of its host."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages, judged_pages(spark, root), URL_RULES).drop("url")
