from scoreloom.operators import blocks


def test_expanding_rows_after_shuffle_produces_same_blocks(spark, monkeypatch):
    def expand(df):
        return df.selectExpr("id", "array(id * 2D, id * id) AS features")

    def collect_blocks(df, **options):
        with blocks.Blocks(
            df, "id", ["features"], lambda batch: batch.to_pydict(), 800, 7, **options
        ) as row_blocks:
            return row_blocks.rdd.collect()

    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 50)
    expected = collect_blocks(expand(spark.range(400)))
    assert (
        len(expected) == 16
        and collect_blocks(spark.range(400), expand=expand) == expected
    )
