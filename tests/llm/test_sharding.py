import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, lit

from tests.llm.made_up import edge_case_documents, edge_case_texts
from tests.support import as_pandas, assert_same_rows
from tillwatch.llm.queries import document_shards
from tillwatch.llm.sharding import assign_shards, build_group_links, write_shards
from tillwatch.runtime import create_local_df


def assert_balanced(assignments, num_shards: int, slack: float = 0.005) -> None:
    shard_sizes = assignments.groupby("shard")["size"].sum()
    mean_size = shard_sizes.sum() / num_shards
    assert set(shard_sizes.index) <= set(range(num_shards))
    assert shard_sizes.max() <= mean_size + max(
        slack * mean_size, assignments["size"].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_swaps_between_full_shards_colocate_most_linked_documents(spark):
    rng = random.Random(0)
    links = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(800)
        for _ in range(4)
    ]
    sizes_df = create_local_df(
        spark,
        [(node, rng.randint(5, 15)) for node in range(800)],
        "doc_id bigint, size bigint",
    )
    assignments = as_pandas(
        assign_shards(
            sizes_df, create_local_df(spark, links, "a bigint, b bigint"), 4, slack=0.02
        )
    )
    assert_balanced(assignments, 4, slack=0.02)
    shard_by_doc = dict(zip(assignments.doc_id, assignments.shard))
    assert len(shard_by_doc) == 800 and sum(
        shard_by_doc[a] != shard_by_doc[b] for a, b in links
    ) < 0.3 * len(links)


def test_oversized_group_is_split_independently_of_input_partitioning(spark):
    members_df = spark.range(3000).selectExpr(
        "id AS doc_id", "10 AS size", "if(id % 3 = 0, 0, NULL) AS copy"
    )
    input_dfs = members_df.coalesce(1), members_df.orderBy(desc("doc_id")).repartition(
        5
    )
    first_df, second_df = (
        assign_shards(df, build_group_links(df, "copy"), 8, sweeps=2)
        for df in input_dfs
    )
    assert_same_rows(first_df, second_df)
    assignments = as_pandas(first_df)
    assert_balanced(assignments, 8)
    assert assignments[
        assignments.doc_id % 3 == 0
    ].shard.value_counts().max() == pytest.approx(375, abs=2)


def test_assign_shards_handles_edge_case_sizes_and_links(spark):
    sizes_df = create_local_df(
        spark,
        [(1, None), (2, -5), (3, 0), (3, 0), (None, 4)],
        "doc_id bigint, size bigint",
    )
    links_df = create_local_df(
        spark, [(1, 1), (1, None), (2, 99), (1, 2), (2, 1)], "a bigint, b bigint"
    )
    assignments = as_pandas(assign_shards(sizes_df, links_df, 1))
    assert sorted(assignments.doc_id) == [1, 2, 3] and set(assignments["size"]) == {0}
    assert_balanced(assignments, 1)


def test_edge_case_documents_are_sized_by_byte_length(spark, tmp_path):
    edge_case_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assignments_df = document_shards(spark, str(tmp_path))
    encoded = {
        doc_id: (text or "").encode() for doc_id, text in edge_case_texts().items()
    }
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert_same_rows(assignments_df.select("doc_id", "size", "text_crc32"), expected)
    assert_balanced(as_pandas(assignments_df), 8)


def test_document_shards_colocates_duplicates_in_balanced_shards(
    spark, shop_dir, table
):
    assignments = as_pandas(document_shards(spark, shop_dir))
    texts = table("documents")
    assert_balanced(assignments, 8)
    assert (
        sorted(assignments.doc_id) == sorted(texts) and assignments.shard.nunique() == 8
    )
    assert assignments.groupby(assignments.doc_id.map(texts)).shard.nunique().max() == 1


def test_write_shards_limits_rows_per_file_and_sorts_by_slot(spark, tmp_path):
    texts = edge_case_texts()
    output_dir = tmp_path / "shards"
    assignments = [
        (doc_id, index % 2, index // 2) for index, doc_id in enumerate(reversed(texts))
    ]
    assignments_df = create_local_df(
        spark, assignments, "doc_id bigint, shard int, slot bigint"
    )
    write_shards(
        edge_case_documents(spark).withColumn("part", lit("clash")),
        assignments_df,
        str(output_dir),
        rows_per_file=4,
    )
    for shard in (0, 1):
        files = [
            pq.ParquetFile(path).read()
            for path in sorted(output_dir.glob(f"shard={shard}/part=*/*.parquet"))
        ]
        actual = [
            (row["slot"], row["doc_id"], row["text"])
            for file in files
            for row in file.to_pylist()
        ]
        assert actual == [
            (slot, doc_id, texts[doc_id])
            for doc_id, doc_shard, slot in assignments
            if doc_shard == shard
        ]
        assert {len(file) for file in files[:-1]} == {4}


def test_write_shards_does_not_overwrite_existing_output(spark, tmp_path):
    empty_assignments_df = create_local_df(
        spark, [], "doc_id bigint, shard int, slot bigint"
    )
    write_shards(
        edge_case_documents(spark), empty_assignments_df, str(tmp_path / "shards")
    )
    with pytest.raises(FileExistsError):
        write_shards(
            edge_case_documents(spark), empty_assignments_df, str(tmp_path / "shards")
        )
    assert [path.name for path in tmp_path.iterdir()] == ["shards"]
