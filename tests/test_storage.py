import bz2
import gzip
import os
import random
import zlib

import pytest
from quire.sources.sequence import pack_files, read_packed_files

TEXT = "alpha beta\r\ngamma\rdelta\n\xe9t\xe9\n"


def build_store(root):
    """A folder of stored files covering every codec and dirty-content case."""
    # Made up for the test: the .xz/.lzo contents are garbage, and one file holds invalid UTF-8.
    files = {
        "corpus/plain.txt": TEXT.encode(),
        "corpus/noext": b"\xef\xbb\xbfbom line\nno newline at end",
        "corpus/bad utf8+x.txt": b"ok \xff\xfe bytes\n",
        "corpus/sub/two.txt.gz": gzip.compress(b"first member\n") + gzip.compress(b"appended member\n"),
        "corpus/sub/b.txt.bz2": bz2.compress(b"bz line 1\nbz line 2\n"),
        "corpus/sub/z.deflate": zlib.compress(b"zlib line\r\n"),
        "corpus/sub/c.xz": b"\xfd7zXZ\x00garbage",
        "corpus/sub/d.lzo": b"\x89LZO garbage",
        "corpus/.hidden.txt": b"never read\n",
        "corpus/_SUCCESS": b"",
        "corpus/empty.txt": b"",
    }
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(data)
    return files


def expected_lines(files):
    """Brute force: decode by suffix and split lines as the ingest rule says."""
    out = []
    for rel, data in files.items():
        name = rel.rsplit("/", 1)[-1]
        if name.startswith((".", "_")) or name.endswith((".xz", ".lzo")):
            continue
        if name.endswith(".gz"):
            data = gzip.decompress(data)
        elif name.endswith(".bz2"):
            data = bz2.decompress(data)
        elif name.endswith(".deflate"):
            data = zlib.decompress(data)
        if data.startswith(b"\xef\xbb\xbf"):
            data = data[3:]
        text = data.decode("utf-8", errors="replace")
        pieces = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        if pieces and pieces[-1] == "":
            pieces = pieces[:-1]
        out += [(name, p) for p in pieces]
    return sorted(out)


def test_packed_files_are_a_round_trip(spark, tmp_path):
    files = [(f"/a b/{k}.txt", bytes(range(256)) * k) for k in range(9)] + [("/é+.gz", gzip.compress(b"x")), ("/.hidden", b""), ("/.hidden", b"")]
    table = spark.createDataFrame(files, "path string, content binary")
    for number, container_bytes in enumerate((1 << 20, 1000)):
        packed = str(tmp_path / f"packed-{number}")
        pack_files(table, packed, container_bytes)
        rows = read_packed_files(spark, packed).collect()
        assert sorted((r.path, bytes(r.content)) for r in rows) == sorted(files)
        containers = {r.container for r in rows}
        assert len(containers) == 1 if number == 0 else 1 < len(containers) < len(files)
        assert all("/part-r-" in c for c in containers)
        with pytest.raises(FileExistsError):
            pack_files(table, packed)
    pack_files(table.limit(0), str(tmp_path / "none"))
    assert read_packed_files(spark, str(tmp_path / "none")).count() == 0


def plain_differences(before, after):
    """The differences of two {path: length}, by walking every file's path down from the top."""
    def holds(inventory, top):
        return [p for p in inventory if p == top or p.startswith(top + "/")]
    found = set()
    for path in before.keys() | after.keys():
        if path in before and path in after:
            if before[path] != after[path]:
                found.add((path, "length", 1, before[path], after[path]))
            continue
        have, lack, difference = (before, after, "removed") if path in before else (after, before, "added")
        tops = [path[:i] for i in range(1, len(path)) if path[i] == "/"] + [path]
        top = next(t for t in tops if not holds(lack, t))
        size = sum(have[p] for p in holds(have, top))
        found.add((top, difference, len(holds(have, top)), *((size, None) if have is before else (None, size))))
    return found
