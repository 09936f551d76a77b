import base64
import gzip
import re
import tracemalloc
import zlib
from urllib.parse import quote

import pytest

from wormwise.llm import secret_scan
from wormwise.llm.secret_scan import find_secrets

# All credentials here are made up for the tests.
KEY = "AKIA" + "ABCDEFGH12345678"
ASSIGNED = 'api_key = "s3cr3t-value"'


def plain(text):
    """Plainly written secrets by their patterns alone."""
    out = []
    for m in re.finditer(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text or "", re.A):
        out += [(m.start(), 0, m.end())] * (len(m[2]) >= 6)
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return sorted(out)


def test_plain_secrets_of_whole_tables(odd_docs, documents, no_docs):
    for text in documents.text:
        own, all_spans = find_secrets(text)
        assert own == plain(text) and {*own} <= {*all_spans}
    rows = odd_docs.select("doc_id", "text", secret_scan.secrets(odd_docs.text).alias("s")).collect()
    assert len(rows) == odd_docs.count() and all(len(r.s.plain) == len(plain(r.text)) for r in rows)
    assert secret_scan.redact(no_docs).count() == 0


@pytest.mark.parametrize("wrap", [
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.urlsafe_b64encode(gzip.compress(s.encode())).decode(),
    lambda s: base64.b64encode(zlib.compress(s.encode())).decode(),
    lambda s: "".join(f"%{b:02X}" for b in s.encode()),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: "".join(f"\\x{b:02x}" for b in s.encode()),
    lambda s: base64.b64encode(quote(base64.b64encode(s.encode()).decode(), safe="").encode()).decode(),
])
def test_encoded_secrets_map_to_their_place(wrap):
    for secret, kind in ((KEY, 1), (ASSIGNED, 0)):
        hidden = wrap(f"x {secret} y")
        text = f"Größe 🙂 {hidden} end"
        own, found = find_secrets(text)
        assert not own
        assert any(s.kind == kind and 8 <= s.start < s.end <= 8 + len(hidden) for s in found)


@pytest.mark.parametrize("wrap", [
    lambda s: base64.b64encode(gzip.compress(gzip.compress(s))).decode(),
    lambda s: quote(gzip.compress(s)),
    lambda s: quote(zlib.compress(s)),
    lambda s: repr(gzip.compress(s))[2:-1],
    lambda s: base64.encodebytes(b"some words before it, so that the secret crosses " + s).decode(),
    lambda s: base64.encodebytes(gzip.compress(bytes(range(256)) + s)).decode(),
    lambda s: "https://example.com/cb/" + base64.urlsafe_b64encode(s).decode().rstrip("=") + "/next-page",
    lambda s: "https://example.com/cb/" + base64.urlsafe_b64encode(gzip.compress(s)).decode(),
    lambda s: base64.b64encode(b"\x00\x01" + s + b"\xff").decode(),
])
def test_secrets_in_layers_within_layers(wrap):
    for secret, kind in ((KEY, 1), (ASSIGNED, 0)):
        hidden = wrap(secret.encode())
        text = f"Größe 🙂 {hidden} end"
        assert any(s.kind == kind and 8 <= s.start < s.end <= 8 + len(hidden) for s in find_secrets(text)[1])
        assert not find_secrets(secret_scan.redacted(text))[1]


def test_escape_maps_to_exact_characters():
    text = "say pass%77ord=abc%64ef now"
    assert find_secrets(text)[1] == [(4, 0, 23)]


def test_content_that_decodes_to_itself_ends():
    deep = KEY
    for _ in range(12):
        deep = base64.b64encode(f"{deep} {deep}"[:4000].encode()).decode()
    assert find_secrets(deep)[1]
    assert find_secrets("%25" * 2000 + "%" * 50)[1] == []


def test_redaction(spark, odd_docs):
    rows = spark.createDataFrame([(1, f"key {KEY}, {ASSIGNED}", 0), (2, "clean", 5), (3, None, None)], "doc_id int, text string, n_chars long")
    out = {r.doc_id: (r.text, r.n_chars) for r in secret_scan.redact(rows).collect()}
    text = 'key [access], [assign]"'
    assert out == {1: (text, len(text)), 2: ("clean", 5), 3: (None, None)}
    assert secret_scan.redact(odd_docs).columns == odd_docs.columns


@pytest.mark.parametrize("filler", ["\0", "made-up filler text. "])
def test_small_text_that_unpacks_to_a_huge_one(filler):
    """Invented secret behind 30 MB of filler, which takes 30 to 90 KB when compressed."""
    stream = zlib.compressobj(9)
    part = (filler * (1_000_000 // len(filler))).encode()
    packed = b"".join(stream.compress(part) for _ in range(30)) + stream.compress(b" password=hunter2222 ") + stream.flush()
    text = "see " + base64.b64encode(packed).decode()
    tracemalloc.start()
    spans = secret_scan.find_secrets(text)[1]
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()
    assert [s.kind for s in spans] == [0]


@pytest.mark.parametrize("chain", ["%" + "25" * 20_000, "\\" + "x5c" * 20_000, "\\" + "u0025" + "25" * 20_000])
def test_long_chains_of_escapes_take_one_pass(chain):
    text = f"{chain}61bc password%{'25' * 9}3Dhunter2222"  # a made-up secret
    spans = [s for s in secret_scan.find_secrets(text)[1] if s.kind != 2]  # the chain itself is a long hex number
    assert spans == [secret_scan.Span(text.index("password"), 0, len(text))]


def test_deeply_packed_content():
    content = b"token=abcdef123456 " * 3  # made up
    for _ in range(1_500):
        content = zlib.compress(content, 0)
    assert {s.kind for s in secret_scan.find_secrets(base64.b64encode(content).decode())[1]} == {0}
