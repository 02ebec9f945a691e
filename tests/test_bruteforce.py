"""Queries without reference SQL, checked against brute-force computations in plain Python."""

import csv
import io
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import support
from learnmart import jobs

SCALES = ["sf0.001", "odd"]


def _landing(folder):
    rows = pq.read_table(f"{folder}/landing_lines.parquet").to_pylist()
    physical = {}
    for r in rows:
        physical.setdefault((r["file_path"], r["line_number"]), r)
    return physical


def _fields(line):
    return next(csv.reader(io.StringIO(line)))


@pytest.mark.parametrize("scale", SCALES)
def test_parse_click_extracts(spark, scale):
    folder = support.data_dir(scale)
    expected = {}
    for (path, n), r in _landing(folder).items():
        if "landing/studentVle/" not in path or n <= 1 or r["line"] == "":
            continue
        f = _fields(r["line"])
        cols = (f + [None] * 6)[:6]
        expected[(path, n)] = (*cols, len(f) > 6)
    got = {
        (r._source_file, r.line_number): (
            r.code_module, r.code_presentation, r.id_student, r.id_site, r.date, r.sum_click, r._rescued_data is not None
        )
        for r in jobs.parse_click_extracts(spark, folder).collect()
    }
    assert got == expected


def _audit(folder):
    per = defaultdict(lambda: {"lines": 0, "loaded": 0, "header": None, "shapes": []})
    for (path, n), r in _landing(folder).items():
        p = per[path]
        p["lines"] += 1
        nf = len(_fields(r["line"])) if r["line"] != "" else 1
        if n == 1:
            p["header"] = nf
        elif r["line"] != "":
            p["loaded"] += 1
            p["shapes"].append(nf)
    out = {}
    for path, p in per.items():
        rescued = sum(1 for nf in p["shapes"] if nf > p["header"])
        delta = p["loaded"] - (p["lines"] - 1)
        status = "FAIL" if delta != 0 else ("WARN" if rescued else "PASS")
        out[path] = (p["lines"] - 1, p["loaded"], rescued, delta, status)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_audit_and_gate(spark, scale):
    folder = support.data_dir(scale)
    want = _audit(folder)
    got = {
        r.source_path: (r.source_data_lines, r.rows_loaded, r.rows_rescued, r.row_delta, r.status)
        for r in jobs.ingest_landing_files(spark, folder).collect()
    }
    assert got == want
    gate = jobs.ingest_gate(spark, folder).collect()
    rank = {"FAIL": 0, "WARN": 1, "PASS": 2}
    assert [r.source_path for r in gate] == sorted(want, key=lambda p: (rank[want[p][4]], p))
    any_fail = any(v[4] == "FAIL" for v in want.values())
    assert all(r.passed is (not any_fail) for r in gate)


@pytest.mark.parametrize("scale", SCALES)
def test_stream_landing_totals(spark, scale):
    folder = support.data_dir(scale)
    audit = _audit(folder)
    want = defaultdict(lambda: [0, 0, 0])
    for path, (_lines, loaded, rescued, _d, _s) in audit.items():
        ds = path.split("landing/")[1].split("/")[0]
        want[ds][0] += 1
        want[ds][1] += loaded
        want[ds][2] += rescued
    got = {r.dataset: [r.files, r.records, r.rescued] for r in jobs.stream_landing_ingest(spark, folder).collect()}
    assert got == dict(want)


def _clicks(folder):
    return pq.read_table(f"{folder}/student_vle.parquet").to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_students_within_five_percent(spark, scale):
    folder = support.data_dir(scale)
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in _clicks(folder):
        k = (r["code_module"], r["code_presentation"])
        rows[k] += 1
        if r["id_student"] is not None:
            exact[k].add(r["id_student"])
    got = jobs.approx_distinct_students_per_course(spark, folder).collect()
    assert {(r.code_module, r.code_presentation) for r in got} == set(rows)
    for r in got:
        k = (r.code_module, r.code_presentation)
        assert r.rows == rows[k]
        assert abs(r.students_estimate - len(exact[k])) <= 0.05 * len(exact[k])


def _int(v):
    try:
        return int(v.strip()) if v is not None and v.strip().lstrip("+-").isdigit() else None
    except ValueError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_approx_click_quantiles_rank_error(spark, scale):
    folder = support.data_dir(scale)
    types = {r["id_site"]: r["activity_type"] for r in pq.read_table(f"{folder}/vle.parquet").to_pylist()}
    groups = defaultdict(list)
    for r in _clicks(folder):
        c = _int(r["sum_click"])
        if c is not None:
            groups[types.get(r["id_site"])].append(c)
    got = {r.activity_type: r for r in jobs.approx_click_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for t, values in groups.items():
        values.sort()
        n = len(values)
        assert got[t].n == n
        for q, v in [(0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)]:
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)  # rank range of the reported value
            target = math.ceil(q * n) - 1
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_sites(spark, scale):
    folder = support.data_dir(scale)
    counts = defaultdict(int)
    rows = _clicks(folder)
    for r in rows:
        counts[r["id_site"]] += 1
    got = {r.id_site: r.share_estimate for r in jobs.frequent_sites(spark, folder).collect()}
    for site, n in counts.items():
        share = n / len(rows)
        if share >= 0.01:
            assert abs(got[site] - share) <= 0.001
        if share < 0.009:
            assert site not in got


def test_engagement_clusters_cover_every_enrollment(spark, small_dir):
    out = jobs.engagement_clusters(spark, small_dir)
    rows = out.collect()
    keys = [r.student_enrollment_key for r in rows]
    assert len(keys) == len(set(keys)) == pq.read_table(f"{small_dir}/student_info.parquet").num_rows
    assert {r.cluster for r in rows} <= set(range(4))
    means = defaultdict(list)
    for r in rows:
        means[r.cluster].append(r.total_clicks)
    order = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert order == sorted(order)
