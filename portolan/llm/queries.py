"""The operators applied to whole tables: functions of (spark, root), where ``root`` holds
``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import (clustering, decontaminate, html_extract, language_id, license_scan,
                          line_dedup, mixing, quality_rules, secret_scan, simhash_dedup,
                          url_filter, vector_codes, warc)
from portolan.llm.tables import join_checked, read, stored
from portolan.storage import new_run_folder


def without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that over 6% of their source's pages share:
    ``doc_id``, ``text`` that stays, ``n_lines_cut``."""
    docs = read(spark, root, "documents").select("doc_id", "source", "text",
                                                 F.col("text").alias("before"))
    before, after = [F.size(F.split(c, "\n")) for c in ("before", "text")]
    # An empty text is what is left of nothing but boilerplate, or of that and one empty line.
    written = F.size(F.array_compact(line_dedup.line_hashes(F.col("before"))))
    return line_dedup.drop_boilerplate(docs, host="source").select(
        "doc_id", "text", F.coalesce(F.when(F.col("text") == "", written).otherwise(before - after),
                                     F.lit(0)).cast("long").alias("n_lines_cut"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited, with the alignment's score."""
    return decontaminate.find_benchmark_passages(read(spark, root, "documents"),
                                                 read(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix of all sources takes each document's words: ``doc_id``, ``size``,
    ``source_size``, ``target`` (words of its source in the mix) and ``taken``."""
    docs = read(spark, root, "documents").select("doc_id", "source", "text")
    sizes = mixing.word_sizes(docs)
    sources = mixing.source_targets(sizes)
    parts = stored(mixing.pack_blocks(docs, sizes, sources)
                   .select("number", "block", F.explode("parts").alias("part"))
                   .select("number", "block", "part.place", "part.doc_id", "part.words"), "parts")
    mix = parts.join(mixing.draw_slots(spark, sources), ["number", "block"])
    taken = mix.groupBy("number", "place").agg(F.sum("words").alias("taken"))
    packed = (parts.groupBy("number", "place")
              .agg(F.first("doc_id").alias("doc_id"), F.sum("words").alias("size"))
              .join(taken, ["number", "place"], "left"))
    empty = (sizes.where("size = 0").join(F.broadcast(mixing.source_numbers(spark, sources)),
                                          F.col("source").eqNullSafe(F.col("name")))
             .select("doc_id", "number", "size", F.lit(0).cast("long").alias("taken")))
    targets = spark.createDataFrame(
        [(int(r.number), int(r.source_size), float(r.target)) for r in sources.itertuples()],
        "number long, source_size long, target double")
    return (packed.select("doc_id", "number", "size", "taken").union(
        empty.select("doc_id", "number", "size", "taken"))
        .join(F.broadcast(targets), "number")
        .select("doc_id", "size", "source_size", "target",
                F.coalesce("taken", F.lit(0)).alias("taken")))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of the labelled ones:
    ``doc_id``, ``held_out`` (not among those learned from), ``lang_pred``, ``score``."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    filters = language_id.train(docs.where(~_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language_id.identify(F.col("text"), filters).alias("found"))
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest doc_id of its near-duplicate
    group: ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``."""
    groups = simhash_dedup.near_duplicates(read(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: ``doc_id``, findings by rule (``n_assign``, ``n_access``,
    ``n_hex``), ``base_sha256`` over the rules' spans, all ``spans`` as kind:start:end, and
    ``n_random``, the findings of the character models."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = secret_scan.train(stored(secret_scan.labelled_strings(docs), "strings"))
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text"), model).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", x["kind"], x["start"], x["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[number(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(joined(F.filter("found", lambda x: x["kind"] != "random")), 256)
        .alias("base_sha256"), joined(F.col("found")).alias("spans"),
        number("random").alias("n_random"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of each document, whether it fails the fixed rules (``base_failed``: under
    50 words, or over half of them in repeated windows), and whether it is ``kept``: those that
    pass and that the isolation forest, calibrated on ``labels``, finds ordinary."""
    counts = quality_rules.counts(F.col("text"))
    rows = stored(read(spark, root, "documents").select("doc_id", counts.alias("c"))
                  .select("doc_id", "c.*"), "rule-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labels = read(spark, root, "labels").where("quality is not null").select(
        "doc_id", (F.col("quality") == 1).alias("good"))
    model = quality_rules.train(rows.where(~failed).join(labels, "doc_id").drop("doc_id"))
    score = quality_rules.anomaly(F.struct(*quality_rules.COUNTS), model)
    return rows.withColumn("anomaly", score).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("anomaly") <= model.threshold))
        .alias("kept"), "anomaly")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages as seekable WARC bundles and reads them back: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, and the record's
    place (``bundle``, ``frame``, ``offset``)."""
    pages = read(spark, root, "pages")
    path = new_run_folder(spark, "warc")
    warc.write_bundles(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.read_records(spark, path).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "bundle", "frame",
        "offset")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page: ``page_id``, ``url``, ``text``, ``n_chars``."""
    return html_extract.extract_main_text(read(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document states: ``doc_id``, ``n_words``; ``n_base`` places where a
    licence is named outright, ``first_word`` and ``last_word`` of them and their
    ``base_labels``; ``labels`` with those found by template; ``score``, the highest share of a
    template or name that was met."""
    found = license_scan.find_licenses(read(spark, root, "documents"))
    at = F.transform("places", lambda p: p["at"])
    named = F.array_distinct(F.transform("places", lambda p: p["label"]))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join(F.sort_array(named), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(named, "labels")), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.col("containment")).alias("score"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of each usable embedding: ``vec_id``, ``cluster``, squared ``distance`` to its
    centroid, that distance summed over the cluster (``cluster_inertia``) and over all
    (``inertia``; both null beyond 64 bits), and ``centroid_sha256``, which names the centroid."""
    found, centroids = clustering.cluster(read(spark, root, "embeddings"))
    inertia = found.groupBy("cluster").agg(F.try_sum("distance").alias("d")).collect()
    sums = {r.cluster: r.d for r in inertia}
    total = None if None in sums.values() else sum(sums.values())
    rows = [(number, sums[number], total if total is None or total < 1 << 63 else None,
             sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
            for number in sorted(sums)]
    named = spark.createDataFrame(
        rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Short code of each usable embedding: ``vec_id``, ``code``, its squared ``error``, the errors
    summed over all vectors with the same label (``label_error``; null beyond 64 bits), and
    ``codebooks_sha256``, which names the codebooks that decode it."""
    found, books = vector_codes.encode(read(spark, root, "embeddings"))
    by_label = stored(found.groupBy(F.col("label").alias("of_label")).agg(
        F.try_sum("error").alias("label_error")), "label-errors")
    return join_checked(found, by_label, found.label.eqNullSafe(by_label.of_label)).select(
        "vec_id", "code", "error", "label_error",
        F.lit(sha256(",".join(map(str, books.ravel())).encode()).hexdigest())
        .alias("codebooks_sha256"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed: ``page_id``, ``host``, ``path``, the site ``rule``
    that decides (null: none does) and the ``verdict``, allow or block."""
    url = F.col("url")
    return (read(spark, root, "pages").select("page_id", "url", url_filter.judge(url).alias("found"))
            .select("page_id", url_filter.host(url).alias("host"), url_filter.path(url).alias("path"),
                    "found.rule", "found.verdict"))
