import os
import time

import pytest

from kestrel.operators import graph
from kestrel.plans import calls as plans
from kestrel.plans import species
from kestrel.sources import packed
from kestrel.sources.calls import read_call_files
from kestrel.sources.sinks import write_delimited


def _write(folder, name, *lines):
    (folder / name).write_text("\n".join(lines) + "\n")


def test_columns_are_taken_by_each_files_header(spark, tmp_path):
    _write(tmp_path, "a.csv", "CALLED_NBR,CALLING_NBR,SERV_ID,START_DATE,MSC,LAC,CELL_ID", "002,001,1,2026-01-01 00:00:00.123456,M,7,")
    _write(tmp_path, "b.csv", "serv_id,start_date,calling_nbr,called_nbr,msc,lac,cell_id", '2,2026-01-02 00:00:00,"0,""3", 04,M,7,00009')
    (tmp_path / "with space").mkdir()
    _write(tmp_path / "with space", "d%.csv", "serv_id,start_date,calling_nbr,called_nbr,msc,lac,cell_id", "4,,1,2,M,7,9")
    spaced = read_call_files(spark, str(tmp_path / "with space"))
    assert [r.serv_id for r in spaced.collect()] == [4]
    rows = {r.serv_id: r for r in read_call_files(spark, str(tmp_path)).collect()}
    assert (rows[1].calling_nbr, rows[1].called_nbr, rows[1].cell_id, rows[1].start_date.microsecond) == ("001", "002", None, 123456)
    assert (rows[2].calling_nbr, rows[2].called_nbr, rows[2].cell_id, rows[2].received_at) == ('0,"3', " 04", "00009", None)
    _write(tmp_path, "c.csv", "serv_id,start_date,calling_nbr,msc,lac,cell_id", "3,2026-01-02 00:00:00,1,M,7,9")
    with pytest.raises(ValueError, match="called_nbr"):
        read_call_files(spark, str(tmp_path))


def test_packed_ids_keep_their_spaces(spark):
    lines = lambda text: spark.createDataFrame([(text,)], "value string")
    assert [r.id for r in packed.parse_packed_vertices(lines(" 01,, ,02")).collect()] == [" 01", "02"]
    assert [tuple(r) for r in packed.parse_packed_scores(lines("' a', 'b',|| 1, 2.5")).collect()] == [(" a", 1.0), ("b", 2.5)]
    with pytest.raises(Exception, match="odd number"):
        packed.parse_packed_edges(lines("1,2,3")).collect()
    with pytest.raises(Exception, match="differ in length"):
        packed.parse_packed_scores(lines("'a','b'||1")).collect()


def test_long_packed_edge_line_is_read_in_one_pass(spark):
    start, n = time.monotonic(), 30_000
    line = spark.range(1).selectExpr(f"concat_ws(',', sequence(1, {2 * n})) AS value")
    assert packed.parse_packed_edges(line).where("int(src) % 2 = 1 AND dst = src + 1").count() == n
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("n", [0, 1, 5])
def test_export_has_two_files_however_few_rows(spark, tmp_path, n):
    out = str(tmp_path / "out")
    write_delimited(spark.range(n), out, files=2)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 2 and sum(len(open(os.path.join(out, f)).read().split()) for f in files) == n


def test_a_stopped_load_is_not_marked_complete(spark, sf001, monkeypatch):
    written, real = [], plans.write_table

    def stops(df, path):
        if path.endswith("/calls") and not any(p.endswith("/calls") for p in written):
            written.append(path)
            raise RuntimeError("stopped")
        written.append(path)
        return real(df, path)

    monkeypatch.setattr(plans, "write_table", stops)
    with pytest.raises(RuntimeError):
        plans.load_call_records(spark, sf001)
    assert not any(p.endswith("/complete") for p in written)
    loaded = plans.load_call_records(spark, sf001)
    marker = spark.read.parquet(next(p for p in written if p.endswith("/complete"))).first()
    assert marker.calls == loaded.count() and marker.rejected > 0


def test_every_hub_is_split(spark):
    star = spark.createDataFrame([(0, i) for i in range(1, 30)] + [(100, i) for i in range(101, 130)], "src long, dst long")
    left, _ = graph.salted_sides(graph.symmetric_edges(star), 4)
    assert {r.b: r.n for r in left.where("b % 100 = 0").groupBy("b").agg({"salt": "max"}).toDF("b", "n").collect()} == {0: 7, 100: 7}
    assert graph.wedges(star, block=4).count() == graph.wedges(star).count() == 2 * 29 * 28


def test_vector_lines(spark, tmp_path):
    folder = tmp_path / "made up"
    folder.mkdir()
    # Deliberately broken lines among good ones.
    bad = ["x 1:2", "1 0:1", "1 2:1 2:3", "1 3:1 2:1", "1 2:", "1 2", "1 1.5:2", "1 2:nan", "1 99999999999:1"]
    _write(folder, "a.txt", "# a comment", "", "1 1:0.1  3:2e-3 ", "1 1:0.1 3:2e-3", *bad[:5])
    _write(folder, "b.txt", "-2.5", "0 5:7", *bad[5:])
    got = sorted((r.label, r.features) for r in species.load_vector_files(spark, str(folder)).collect())
    assert got == [(-2.5, [0.0] * 5), (0.0, [0.0, 0.0, 0.0, 0.0, 7.0]), (1.0, [0.1, 0.0, 0.002, 0.0, 0.0]), (1.0, [0.1, 0.0, 0.002, 0.0, 0.0])]
    lines = species.parse_vector_lines(spark.read.text(str(folder)))
    assert sorted(r.value for r in lines.where("NOT readable").collect()) == sorted(bad)
