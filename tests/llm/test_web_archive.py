"""Round trips through archives, and the ZIP directory in both of its forms."""

import zipfile
from io import BytesIO

import pytest

from ledgerlake.llm import web_archive as archive

PAGES = [
    (1, "http://a.example/", "<p>same</p>"), (7, "http://b.example/ü x\r\ny", "<p>same</p>"), (4, None, "<p>same</p>"),
    (2, "http://c.example/", None), (3, "http://c.example/", ""), (5, "u", "é\r\n\r\n" * 20_000), (6, "u", "x\r\n\r\n"),
]


def test_pages_come_back_as_they_were(spark):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, payload string").repartition(3)
    found = {r.page_id: r for r in archive.archived_pages(pages).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        row, payload = found[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), archive.digest_of(payload))
        newest = max(i for i, _, other in PAGES if (other or "") == (html or ""))
        assert row.record_type == ("response" if newest == page_id else "revisit")
        assert row.refers_to == (None if newest == page_id else newest)
        assert row.payload is None if row.refers_to else bytes(row.payload) == payload
    assert archive.archived_pages(pages.limit(0)).count() == 0


def test_small_payloads_and_repeated_rows_are_responses(spark):
    rows = [(1, "u", "a"), (1, "u", "a"), (2, "u", "a"), (None, "u", "long enough"), (3, "u", "long enough"), (4, "u", "long enough")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r.page_id or 0, r.record_type) for r in archive.archived_pages(pages, 5).collect())
    assert found == [(0, "response"), (1, "response"), (1, "response"), (2, "response"), (3, "revisit"), (4, "response")]


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 20])
def test_members_are_found_in_plain_and_64_bit_directories(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    packed = BytesIO()
    with zipfile.ZipFile(packed, "w") as file:
        file.comment = b"a comment"
        for number in range(30):
            file.writestr(f"member-{number}", b"content %d " % number * 9)
        file.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
    data = packed.getvalue()
    assert (b"PK\6\6" in data) == (limit == 20)
    members = archive.directory(packed, len(data))
    assert len(members) == 31
    for number in range(30):
        member = members[f"member-{number}"]
        at = archive.member_start(packed, member)
        assert data[at : at + member.size] == b"content %d " % number * 9
    with pytest.raises(ValueError, match="compressed"):
        archive.member_start(packed, members["packed"])
