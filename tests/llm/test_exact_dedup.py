"""Test block-based exact deduplication against a brute-force grouping by text."""

import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ordermill.llm.exact_dedup import exact_duplicates, assign_content_ids
from ordermill.llm.frames import document_key
from tests.compare import collect_sorted_rows
from tests.llm.corpora import TextGenerator, documents, edge_case_rows


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (doc_id, len(text or ""))
        )
    expected = Counter()
    for content, members in groups.items():
        members.sort(key=lambda member: (-member[1], member[0] is None, member[0] or 0))
        digest = hashlib.sha256(content).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            expected[doc_id, members[0][0], len(members), rank == 0, digest] += 1
    return expected


def test_duplicate_groups_and_retained_rows_match_brute_force(at_scale):
    generator = TextGenerator(3)
    long_text = generator.text(20_000)
    frequent_text = generator.text(30)
    block = "ab" * 2**15
    texts = [
        long_text,
        long_text.replace(" ", "\n\n"),
        long_text + "!",
        "!" + long_text[1:],
        *[frequent_text] * 40,
    ]
    texts += [
        block,
        block * 2,
        block * 3,
        block + " " + block,
        "a b",
        "ab",
        "ab  ",
        "AB",
        "é😀 ",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result_df = exact_duplicates(documents(at_scale, rows), block_bytes=len(block))
    assert result_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    assert Counter(collect_sorted_rows(result_df)) == brute_force(rows)


def test_content_ids_handle_hash_collisions_and_batch_boundaries(at_scale):
    session = at_scale.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = TextGenerator(4).random
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 7))) for _ in range(300)]
    contents = documents(session, enumerate(texts)).select(
        document_key(), F.col("text").cast("binary").alias("content")
    )
    result_df = assign_content_ids(
        contents, 2, spread=lambda content: F.pmod(F.xxhash64(content), F.lit(2))
    )
    pairs = [(texts[row.key.doc_id], row.identity) for row in result_df.collect()]
    assert len(pairs) == len(texts)
    assert (
        len(set(pairs))
        == len(set(texts))
        == len({content_id for _, content_id in pairs})
    )


def test_empty_input_has_no_duplicates(spark):
    assert collect_sorted_rows(exact_duplicates(documents(spark, []))) == []
