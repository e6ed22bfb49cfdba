import hashlib
from collections import defaultdict

from scoreloom.llm.exact_duplicates import (
    KEY_BITS,
    Bucket,
    BucketDirectory,
    HashIndex,
    find_exact_duplicates,
)
from tests.llm.corpus import generate_text, table, with_edge_case_rows

# A third of the rows are duplicates of one text.
ROWS = with_edge_case_rows(
    [
        *["Same"] * 100,
        "sAME",
        "É",
        "é",
        "a b",
        "a  b",
        *(generate_text(n % 150, 20) for n in range(190)),
    ]
)


def reference_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(normalised_text).hexdigest(),
        )
        for normalised_text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_directory_doubles_to_max_bucket_depth():
    directory = BucketDirectory(
        [Bucket(0b0, 1), Bucket(0b10, 2), Bucket(0b110, 3), Bucket(0b111, 3)]
    )
    assert directory.depth == 3
    assert [directory.number_of(slot << (KEY_BITS - 3)) for slot in range(8)] == [
        0,
        0,
        0,
        0,
        1,
        1,
        2,
        3,
    ]


def test_duplicate_groups_match_reference(spark):
    assert sorted(
        find_exact_duplicates(table(spark, ROWS)).collect()
    ) == reference_exact_duplicates(ROWS)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, [])).isEmpty()


def test_incremental_inserts_split_buckets_and_resolve_hash_collisions(
    spark, tmp_path, many_tasks
):
    initial_index = HashIndex(
        spark, str(tmp_path), bucket_bytes=2000, hash_bits=6
    ).insert(table(spark, ROWS[::3]))
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob("buckets/*")}
    updated_index = initial_index.insert(table(spark, ROWS[1::3] + ROWS[2::3]))
    assert sorted(
        updated_index.look_up(table(spark, ROWS)).collect()
    ) == reference_exact_duplicates(ROWS)
    assert (
        updated_index.entries().select("key").distinct().count()
        <= 64
        < updated_index.entries().count()
    )

    buckets = sorted(updated_index.buckets(), key=lambda bucket: bucket.span().start)
    assert (
        len(buckets) > len(initial_index.buckets())
        and BucketDirectory(buckets).depth == 6
    )
    spans = [bucket.span() for bucket in buckets]
    assert [0, *(span.stop for span in spans)] == [
        *(span.start for span in spans),
        2**KEY_BITS,
    ]
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    assert sorted(
        initial_index.look_up(table(spark, ROWS[::3])).collect()
    ) == reference_exact_duplicates(ROWS[::3])


def test_index_can_be_reopened_with_more_shuffle_partitions(spark, tmp_path):
    HashIndex(spark, str(tmp_path)).insert(table(spark, ROWS))
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", 16)
    index = HashIndex(new_session, str(tmp_path), version=1).insert(
        table(new_session, [(999, "same")])
    )
    all_rows = [*ROWS, (999, "same")]
    assert sorted(
        index.look_up(table(new_session, all_rows)).collect()
    ) == reference_exact_duplicates(all_rows)
    assert index.look_up(table(new_session, [(1, "never seen")])).first()[1:4] == (
        None,
        None,
        None,
    )
