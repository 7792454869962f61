"""Zipped snapshots built by the test, read back and compared with a plain
Python reading of the same archives."""

import io
import zipfile

import pytest

from rateloom.sources import archives as arc


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def expected_lines(path, blob):
    out = []
    with zipfile.ZipFile(io.BytesIO(blob)) as zf:
        for info in zf.infolist():
            if info.is_dir():
                continue
            parts = zf.read(info).split(b"\n")
            if parts[-1] == b"":
                parts.pop()
            for i, p in enumerate(parts):
                if i < len(parts) - 1 or zf.read(info).endswith(b"\n"):
                    p = p[:-1] if p.endswith(b"\r") else p
                out.append((path, info.filename, i + 1, p.decode("utf-8")))
    return out


# Snapshot contents are made up for the test.
A = make_zip([
    ("snap-a/", b""),
    ("snap-a/ratings.dat", b"1::10::4.5::1000\r\n2::10::3::2000\nbad line\n3::99::5::3000\n1::11::2::4000"),
    ("snap-a/movies.dat", b"10::Alpha (1995)::Drama|Comedy\n10::Alpha again (1995)::Drama\n"
                          b"11::Beta::\n12::Gamma (2001)::A::B\n x1::Broken::C\n"),
    ("snap-a/README.txt", b"notes\n\nmore notes\n"),
    ("snap-a/empty.txt", b""),
])
B = make_zip([
    ("snap-b/ratings.dat", b"5::10::1::5000\n"),
    ("snap-b/movies.dat", "10::Ålpha (1995)::Drama\n".encode("utf-8")),
])


def archives_df(spark):
    return spark.createDataFrame([("a.zip", bytearray(A)), ("b.zip", bytearray(B))], "path string, content binary")


def test_member_lines_match_plain_reading(spark):
    got = sorted(tuple(r) for r in arc.read_archive_members(archives_df(spark)).collect())
    want = sorted(expected_lines("a.zip", A) + expected_lines("b.zip", B))
    assert got == want
    assert ("a.zip", "snap-a/README.txt", 2, "") in got


def test_snapshot_join_per_archive(spark):
    lines = arc.read_archive_members(archives_df(spark))
    joined = arc.join_snapshot(arc.snapshot_ratings(lines), arc.first_lines(arc.snapshot_catalogue(lines)))
    rows = sorted((r["path"], r["user_id"], r["item_id"], r["rating"], r["title"], r["genres"])
                  for r in joined.collect())
    assert rows == [
        ("a.zip", 1, 10, 4.5, "Alpha (1995)", "Drama|Comedy"),
        ("a.zip", 1, 11, 2.0, "Beta", ""),
        ("a.zip", 2, 10, 3.0, "Alpha (1995)", "Drama|Comedy"),
        ("a.zip", 3, 99, 5.0, None, None),
        ("b.zip", 5, 10, 1.0, "Ålpha (1995)", "Drama"),
    ]


def test_snapshot_catalogue_keeps_extra_separators(spark):
    cat = arc.snapshot_catalogue(arc.read_archive_members(archives_df(spark)))
    rows = {(r["path"], r["line_no"]): (r["item_id"], r["title"], r["genres"]) for r in cat.collect()}
    assert rows[("a.zip", 4)] == (12, "Gamma (2001)", "A::B")
    assert ("a.zip", 5) not in rows


def test_member_lines_large_member_in_chunks():
    data = b"".join(b"%d::1::4::1\n" % i for i in range(50000)) + b"tail\r"
    lines = list(arc.member_lines(io.BytesIO(data), chunk=1000))
    assert len(lines) == 50001 and lines[0] == "0::1::4::1" and lines[-1] == "tail\r"


def test_read_archives_from_files(spark, scratch):
    for name, blob in (("a.zip", A), ("b.zip", B)):
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(blob)
    with open(f"{scratch}/skip.txt", "w") as f:
        f.write("not an archive")
    df = arc.read_archives(spark, scratch)
    got = sorted((r["path"].rsplit("/", 1)[-1], r["member"], r["line_no"], r["line"])
                 for r in arc.read_archive_members(df).collect())
    want = sorted(expected_lines("a.zip", A) + expected_lines("b.zip", B))
    assert got == want


def test_read_line_files(spark, scratch):
    from rateloom.sources.text_lines import read_line_files
    # Made-up delivery files: CRLF line ends, a blank line, no final newline.
    with open(f"{scratch}/r1.dat", "wb") as f:
        f.write(b"1::10::4::1000\r\n\n2::11::3::2000")
    with open(f"{scratch}/r2.dat", "wb") as f:
        f.write(b"3::12::5::3000\n")
    rows = sorted((r["file"].rsplit("/", 1)[-1], r["line_no"], r["line"])
                  for r in read_line_files(spark, scratch).collect())
    assert rows == [("r1.dat", 1, "1::10::4::1000\r"), ("r1.dat", 2, ""), ("r1.dat", 3, "2::11::3::2000"),
                    ("r2.dat", 1, "3::12::5::3000")]


# Unicode White_Space characters, spelled out independently of the library.
WHITE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
         + "\u2028\u2029\u202f\u205f\u3000")


def plain_snapshot(path):
    """The shipped archives read and parsed with plain Python."""
    import re

    import pyarrow.parquet as pq
    lines, ratings, catalogue = [], [], []
    for row in pq.read_table(path).to_pylist():
        lines += expected_lines(row["path"], row["content"])
    for p, member, n, line in lines:
        if member.endswith("ratings.dat"):
            f = line.split("::")
            if (len(f) == 4 and all(re.fullmatch(r"-?[0-9]+", f[i]) for i in (0, 1, 3))
                    and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", f[2])):
                ratings.append((p, int(f[0]), int(f[1]), float(f[2]), int(f[3])))
        elif member.endswith("movies.dat"):
            f = line.split("::", 2) + ["", ""]
            ident = f[0].strip(WHITE)
            if re.fullmatch(r"[0-9]+", ident):
                catalogue.append((p, n, int(ident), f[1], f[2]))
    first = {}
    for p, n, item, title, genres in sorted(catalogue):
        first.setdefault((p, item), (title, genres))
    joined = [(p, u, i, r, t) + first.get((p, i), (None, None)) for p, u, i, r, t in ratings]
    return lines, catalogue, joined


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shipped_archives_against_plain_reading(spark, scale):
    from rateloom.plans import snapshots
    from tests.oracle import data_dir
    base = data_dir(scale)
    lines, catalogue, joined = plain_snapshot(f"{base}/archives.parquet")
    assert sorted(tuple(r) for r in snapshots.read_archive_members(spark, base).collect()) == sorted(lines)
    assert sorted(tuple(r) for r in snapshots.load_archive_catalogue(spark, base).collect()) == sorted(catalogue)
    def order(r):
        return tuple((v is None, v) for v in r)
    got = [tuple(r) for r in snapshots.load_archive_snapshot(spark, base).collect()]
    assert sorted(got, key=order) == sorted(joined, key=order)
