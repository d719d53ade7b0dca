"""Block operations on a few hand-made images."""

import pytest

from fitloom.operators import blocks
from fitloom.plans import images


@pytest.fixture(scope="module")
def packed(spark):
    rows = [(i, [i, i + 1, i + 2, i + 3, i + 4, i + 5]) for i in (30, 10, 50, 20, 40)]
    return blocks.pack(spark.createDataFrame(rows, "image_id long, pixels array<smallint>"), "image_id", ["image_id", "pixels"], 2).persist()


def test_slice_keeps_blocks_whole(packed):
    ids = lambda a, b: [[x.image_id for x in r.rows] for r in blocks.select_blocks(packed, a, b).orderBy("block_id").collect()]
    assert ids(0, 3) == [[10, 20], [30, 40], [50]]
    assert ids(1, 2) == [[30, 40]] and ids(2, 2) == [] == ids(3, 9)


def test_reshape_inside_blocks(packed):
    got = {r.block_id: r.matrices for r in blocks.reshape_blocks(packed, "pixels", 2, 3).collect()}
    assert got[2] == [[[50, 51, 52], [53, 54, 55]]] and len(got[0]) == 2
    with pytest.raises(Exception, match="image"):
        blocks.reshape_blocks(packed, "pixels", 2, 2).collect()


def test_zip(spark):
    pixels = spark.createDataFrame([(1, [1]), (2, [2]), (3, [3]), (5, [5])], "image_id long, pixels array<smallint>")
    digits = spark.createDataFrame([(3, 7), (1, 0), (4, 9), (5, 5)], "image_id long, digit int")
    joined, unmatched = images.zip_blocks(pixels, digits, 2)
    assert [[tuple(x) for x in r.rows] for r in joined.orderBy("block_id").collect()] == [[(0, 1, [1], 0), (1, 3, [3], 7)], [(2, 5, [5], 5)]]
    assert {tuple(r) for r in unmatched.collect()} == {(2, "x"), (4, "y")}
    with pytest.raises(Exception, match="is on one side only"):
        images.zip_blocks(pixels, digits, 2, strict=True)[0].collect()
    assert images.zip_blocks(pixels, digits.withColumn("image_id", digits.image_id * 0 + 1).limit(1), 2)[0].count() == 1


@pytest.mark.parametrize("size", [1000, 7])
def test_shape_and_counts(spark, sf001, size):
    valid = images.valid_images(spark, sf001).count()
    shape = images.image_block_shape(spark, sf001, size).first()
    assert tuple(shape) == (-(-valid // size), valid, 784, 784, "smallint")
    rows = images.image_block_counts(spark, sf001, size).collect()
    assert len(rows) == shape.n_blocks and sum(r.n_rows for r in rows) == valid
    assert {(r.total_rows, r.expected_rows) for r in rows} == {(valid, valid)}
    assert sorted(r.n_rows for r in rows)[1:] == [size] * (len(rows) - 1)


def test_shape_without_images(spark):
    empty = spark.createDataFrame([], "image_id long, width int")
    assert tuple(blocks.shape(blocks.pack(empty, "image_id", ["width"], 3), "width", "smallint").first()) == (0, 0, None, None, "smallint")
