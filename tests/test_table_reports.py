"""Reports over small tables made up for the tests, with results worked out by hand or by plain Python."""

import random

from fitloom.plans import images, svm, tokens


def store(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_bin_thresholds_keep_their_rank(spark):
    rng = random.Random(3)
    draws = {0: lambda: rng.gauss(0, 1), 1: lambda: rng.choice([-2.0, -1.0, 0.0, 0.0, 5.0, 6.0, 7.0]), 2: lambda: 1 + rng.random(), 3: lambda: 4.0}
    held = {("few", s): [d() for _ in range(37)] for s, d in draws.items()}
    held |= {("many", s): [d() if rng.random() < 0.6 else 0.0 for _ in range(3000)] for s, d in draws.items()}
    rows = []
    for name, n in (("few", 37), ("many", 3000)):
        for i in range(n):
            stored = [s for s in range(4) if held[name, s][i] or i % 2]
            rows.append((name, i, 4, stored, [held[name, s][i] for s in stored]))
    samples = spark.createDataFrame(rows, "dataset string, sample_id long, width int, indices array<int>, values array<double>")
    got = {}
    for r in svm.bin_thresholds(samples, 8).collect():
        got.setdefault((r.dataset, r.slot), {})[r.j] = r.threshold
    assert got.keys() == {key for key, values in held.items() if len(set(values)) > 4}
    for key, cuts in got.items():
        values = held[key]
        assert sorted(cuts) == list(range(1, 8)) and [cuts[j] for j in sorted(cuts)] == sorted(cuts.values())
        for j, cut in cuts.items():
            assert cut in values
            assert sum(v < cut for v in values) <= (j / 8 + 0.01) * len(values)
            assert sum(v <= cut for v in values) >= (j / 8 - 0.01) * len(values)


def test_profile_and_conflicts(spark, tmp_path):
    lines = ["1 1:2 3:4", "0 3:4 1:2", "0 1:2 2:0 3:4", "1 2:5", "# note", "  ", "x 1:1", "1 9:1", "1 2:5"]
    rows = [(10 + i, "d", f"f{i % 2}", i, line) for i, line in enumerate(lines)]
    rows += [rows[0], (99, "d", "f0", 0, lines[0]), (50, "stray", "f", 1, "2.5 4:1")]
    base = store(
        spark, tmp_path, svm_lines=(rows, "line_id long, dataset string, file_name string, line_no int, line string"),
        svm_datasets=([("d", "binary", 3, 2), ("empty", "regression", None, None)], "dataset string, task string, num_features int, num_classes int"))
    got = {r.dataset: r.asDict() for r in svm.svm_dataset_profile(spark, base).collect()}
    assert got.keys() == {"d", "stray", "empty"}
    want = dict(rows_delivered=11, lines=9, files=2, skipped=2, valid=4, invalid=3, max_index=3, labels=2, task="binary", in_catalogue=True, has_lines=True)
    assert {k: got["d"][k] for k in want} == want and got["d"]["mean_nnz"] == 7 / 4
    assert (got["stray"]["in_catalogue"], got["stray"]["max_index"], got["stray"]["task"]) == (False, 4, None)
    assert (got["empty"]["has_lines"], got["empty"]["lines"], got["empty"]["max_index"]) == (False, 0, None)
    assert [tuple(r) for r in svm.svm_conflicting_duplicates(spark, base).collect()] == [("d", 10, 2, 2, [0.0, 1.0])]


def test_first_postings(spark, tmp_path):
    rows = [(5, ["a", None, "b"], "x", 20), (3, ["a", None, "b"], None, 20), (9, ["a", None, "b"], "y", 30), (1, ["b", "a"], "x", 1),
            (7, None, "x", 1), (8, None, "x", 2), (2, [], "x", 5), (4, [], "x", 4), (9, ["a", None, "b"], "y", 30)]
    base = store(spark, tmp_path, token_docs=(rows, "doc_id long, terms array<string>, topic string, posted_at int"))
    got = {r.doc_id: (r.topic, r.n_terms, r.first_doc_id, r.is_repost) for r in tokens.token_doc_dedupe(spark, base).collect()}
    assert got == {5: ("x", 2, 3, True), 3: (None, 2, 3, False), 9: ("y", 2, 3, True), 1: ("x", 2, 1, False), 7: ("x", None, 7, False),
                   8: ("x", None, 8, False), 2: ("x", 0, 4, True), 4: ("x", 0, 4, False)}


def test_image_reports(spark, tmp_path):
    pixels = {1: [0, 9], 2: [0, 9], 3: [0, 9], 4: [5, 5], 5: [5, 5], 6: None, 7: [1], 8: [0, 300], 9: [7, 7]}
    rows = [(i, "a" if i < 6 else "b", 1, 2, px, 0) for i, px in pixels.items()]
    labels = [(1, 1, 4, "ann", 1), (2, 2, 4, "ann", 1), (3, 3, 6, "bo", 1), (4, 3, 7, "ann", 2), (5, 5, 2, "bo", 1), (6, 8, 3, "bo", 1), (7, 77, 3, "bo", 1)]
    base = store(
        spark, tmp_path, image_pixels=(rows + rows[:1], "image_id long, source string, width int, height int, pixels array<smallint>, captured_at int"),
        image_labels=(labels + labels[:1], "label_id long, image_id long, digit int, labeler string, labeled_at int"))
    groups = sorted(map(tuple, images.image_duplicate_uploads(spark, base).collect()))
    assert groups == [(1, 3, [1, 2, 3], [4, 7], True), (4, 2, [4, 5], [2], False)]
    got = {r.source: tuple(r)[1:] for r in images.image_source_profile(spark, base).collect()}
    # images, valid, missing, bad_length, bad_range, labelled, conflicts, duplicates
    assert got == {"a": (5, 5, 0, 0, 0, 4, 1, 3), "b": (4, 1, 1, 1, 1, 0, 0, 0)}
