"""Pages through WARC packages and back, and their main text."""

from __future__ import annotations

import base64
import hashlib
import tracemalloc
import zipfile

from pyarrow import fs

from tripwise.llm.main_text import MIN_IMPORTANCE, blocks, main_text, style_tree
from tripwise.llm.warc_archive import read_packages, stored_members, write_packages


def test_round_trip_with_revisits(spark, tmp_path):
    # made-up pages; ids 2, 5 and 7 are equal, as are the null and the empty one
    pages = {9: None, 3: "", 2: "<p>é\r\n\r\n</p>", 7: "<p>é\r\n\r\n</p>", 5: "<p>é\r\n\r\n</p>", 8: "x" * 100_000}
    df = spark.createDataFrame([(i, None if i == 8 else f"http://h/{i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    found = {int(r["page_id"]): r for r in read_packages(spark, write_packages(df, str(tmp_path / "zip"))).collect()}
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        raw, row = (html or "").encode(), found[i]
        first = min(k for k, h in pages.items() if (h or "") == (html or ""))
        assert (row["payload_bytes"], row["payload_digest"]) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (row["record_type"], row["refers_to"], row["payload"]) == (("response", None, raw) if first == i else ("revisit", str(first), None))
    assert read_packages(spark, write_packages(df.limit(0), str(tmp_path / "none"))).count() == 0


def test_zip64_directory(tmp_path):
    with zipfile.ZipFile(tmp_path / "many.zip", "w") as package:
        for i in range(66_000):
            package.writestr(f"{i}", b"" if i else b"first")
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "many.zip")) as file:
        members = stored_members(file)
        assert len(members) == 66_000 and file.read_at(members[0].size, members[0].start) == b"first"


def test_blocks_of_broken_markup():
    page = "<nav>menu</nav><script>var a='</p>'</script><p>One <b>t&amp;o<br>three<p>four</i><div class='cookie-notice'>ok?</div><li>a<li>b<!-- c --><footer>end"
    assert [text for _, text in blocks(page)] == ["One t&o three", "four", "a", "b"]
    assert [text for _, text in blocks("<p>out</p><article><header>Title</header>in<aside>x</aside></article>")] == ["Title", "in"]
    assert blocks(None) == blocks("") == blocks("<p> </p>") == []


def test_site_furniture_is_cut(spark):
    page = lambda i: f"<div class=box>Call us today</div><div class=story>Story {i} about {'many ' * (i % 3)}things</div>"
    rows = [(i, f"http://Host/{i}", page(i)) for i in range(12)] + [(20, None, page(20)), (21, "http://other/", None), (22, "not a url", "text")]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "Story 0 about things" and found[20].startswith("Call us today Story") and (found[21], found[22]) == ("", "text")
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_names_do_not_remove_the_article():
    lines = lambda page: [text for _, text in blocks(page)]
    aside = "<div class=sidebar>Links</div>"
    for name in ("has-sidebar", "no-sidebar", "content-with-sidebar"):
        assert lines(f"<html class={name}><body class={name}><p>Story</p></body></html>") == ["Story"]
        assert lines(f"<div class={name}><p>A longer story</p>{aside}</div>") == ["A longer story"]
        assert lines(f"<main class={name}><div id={name}><article class={name}><p>Story</p>{aside}</article></div><p>A much longer list of things</p></main>")[0] == "Story"
    assert lines("<p>A story without an element of its own</p><div class=related><article>Teaser</article></div>")[0].startswith("A story")


def test_style_tree_has_the_furniture(spark):
    page = lambda i: f"<body class=has-sidebar><nav>Menu</nav><div class=box>Call us</div><article><p>Story {i}</p><div class=end>Thanks for reading</div></article><footer>Imprint</footer>"
    rows = [(i, f"http://host/{i}", page(i)) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    tree = style_tree(pages.selectExpr("'host' AS host", "html"), "host").collect()
    assert sorted(r["importance"] < MIN_IMPORTANCE for r in tree) == [False, True, True, True, True]
    assert {r["page_id"]: r["text"] for r in main_text(pages).collect()} == {i: f"Story {i}" for i in range(12)}


def test_pages_that_share_their_article_keep_it(spark):
    article = "The bridge was opened again on Monday after a year of repairs. " * 3
    page = lambda i, body: f"<html><body><div id='top'>Home News Sport</div>{body}<p>Printed at 10:0{i}</p><!-- session {i} --></body></html>"
    rows = [(f"http://{host}.example/{i}", page(i if host != "same" else 0, body)) for host, body in
            (("same", f"<p>{article}</p>"), ("marked", f"<article><p>{article}</p></article>"), ("plain", f"<div><p>{article}</p></div>")) for i in range(6)]
    found = main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert len(found) == 18 and all(article.strip() in r["text"] for r in found)


def test_deep_and_broken_markup():
    deep = "<div class='ad x'>" * 50_000 + "text" + "</b></i>" * 1000
    tracemalloc.start()
    assert [line for _, line in blocks(deep)] == ["text"]
    assert tracemalloc.get_traced_memory()[1] < 60_000_000
    tracemalloc.stop()
    assert [line for _, line in blocks('<p class="x>One')] == ["One"]
    assert [line for _, line in blocks('<p title="a > b">One<p title=\'">Two')] == ["One", "Two"]
