"""Naming, splitting, sampling and capping: exact results that do not depend on partitioning."""

import random

import pytest

from papersift.operators import assemble


def _names(spark, paths, taken=None, parts=1):
    rows = [(p, p.rsplit("/", 1)[-1]) for p in paths]
    df = spark.createDataFrame(rows, "path string, file_name string").repartition(parts)
    t = spark.createDataFrame([(n,) for n in taken], "name string") if taken else None
    return {r.path: r.dest_name for r in assemble.assign_unique_names(df, t).collect()}


def test_second_order_clash(spark):
    assert _names(spark, ["x/a.pdf", "y/a.pdf", "z/a_1.pdf"]) == {
        "x/a.pdf": "a.pdf", "y/a.pdf": "a_2.pdf", "z/a_1.pdf": "a_1.pdf"
    }


def test_taken_names_and_odd_names(spark):
    paths = ["p/a.pdf", "q/a.pdf", "r/a.pdf", "s/.hidden", "t/.hidden", "u/b.tar.PDF", "v/b.tar.PDF"]
    got = _names(spark, paths, taken=["a.pdf", "a_2.pdf"])
    assert got["p/a.pdf"] == "a_1.pdf" and got["q/a.pdf"] == "a_3.pdf" and got["r/a.pdf"] == "a_4.pdf"
    assert got["s/.hidden"] == ".hidden" and got["t/.hidden"] == ".hidden_1"
    assert got["v/b.tar.PDF"] == "b.tar_1.PDF"
    assert len(set(got.values())) == len(paths)


def test_hot_name_is_unique_on_any_partitioning(spark):
    paths = [f"site{i % 7}/d{i}/fulltext.pdf" for i in range(300)] + ["z/fulltext_5.pdf", "z/x.pdf"]
    one = _names(spark, paths, parts=1)
    many = _names(spark, paths, parts=9)
    assert one == many
    assert len(set(one.values())) == len(paths)
    assert "fulltext_5.pdf" == one["z/fulltext_5.pdf"]
    assert "fulltext_5.pdf" not in {v for k, v in one.items() if k != "z/fulltext_5.pdf"}


@pytest.mark.parametrize("n,size", [(0, 3), (1, 3), (7, 3), (9, 3), (25, 10)])
def test_subsets_exact_sizes(spark, n, size):
    df = spark.createDataFrame([(f"f{i:03d}.pdf",) for i in range(n)], "dest_name string").repartition(4)
    rows = assemble.split_into_subsets(df, size).collect()
    assert len(rows) == n
    by = {}
    for r in rows:
        by.setdefault(r.subset_id, []).append(r.dest_name)
        assert r.subset_name == f"subset_{r.subset_id}"
    sizes = [len(by[k]) for k in sorted(by)]
    assert all(s == size for s in sizes[:-1]) and (not sizes or 0 < sizes[-1] <= size)
    ordered = sorted(rows, key=lambda r: r.dest_name)
    assert [r.subset_id for r in ordered] == sorted(r.subset_id for r in ordered)


def test_subset_size_must_be_positive(spark):
    with pytest.raises(ValueError):
        assemble.split_into_subsets(spark.createDataFrame([], "dest_name string"), 0)


def test_sample_exact(spark):
    df = spark.createDataFrame([(f"d/{i}.pdf", f"{i}.pdf") for i in range(100)], "path string, file_name string")
    a = assemble.sample_exact(df.repartition(1), 10, seed=7).collect()
    b = assemble.sample_exact(df.repartition(6), 10, seed=7).collect()
    c = assemble.sample_exact(df, 10, seed=8).collect()
    assert len(a) == 10 and len({r.path for r in a}) == 10
    assert {r.path for r in a} == {r.path for r in b}
    assert {r.path for r in a} != {r.path for r in c}
    with pytest.raises(ValueError):
        assemble.sample_exact(df, 101, seed=7)
    with pytest.raises(ValueError):
        assemble.sample_exact(df.limit(0), 1, seed=7)


def test_limit_candidates(spark):
    df = spark.createDataFrame([(f"d/{i:02d}.pdf",) for i in range(30)], "path string")
    assert [r.path for r in assemble.limit_candidates(df, 5).orderBy("path").collect()] == [
        f"d/{i:02d}.pdf" for i in range(5)
    ]
    assert assemble.limit_candidates(df, None).count() == 30
    assert assemble.limit_candidates(df, 0).count() == 30


def _plain_names(paths, taken):
    """The rule applied to one file after another."""
    names = {p: p.rsplit("/", 1)[-1] for p in paths}
    in_use, found = set(names.values()) | set(taken), {}
    for path in sorted(paths):
        name = names[path]
        if name not in taken and name not in found.values():
            found[path] = name
            continue
        stem, dot, ext = name.rpartition(".")
        stem, ext = (stem, dot + ext) if stem else (name, "")
        k = next(k for k in range(1, 10**6) if f"{stem}_{k}{ext}" not in in_use)
        found[path] = f"{stem}_{k}{ext}"
        in_use.add(found[path])
    return found


def test_names_equal_the_rule_applied_one_by_one(spark):
    draw = random.Random(11)
    pool = ["a.pdf", "a_1.pdf", "a_2.pdf", "a_1_1.pdf", "b.pdf", "b_9.pdf", "a_03.pdf", "c", "c_1", "a_99999999999999999999.pdf"]
    for n in (1, 30, 300):
        paths = [f"d{i:03d}/{draw.choice(pool)}" for i in range(n)]
        taken = draw.sample(pool + ["a_4.pdf", "a_7.pdf", "b_1.pdf"], 5)
        assert _names(spark, paths, taken, parts=3) == _plain_names(paths, taken)
