"""Page texts, archives and address rules."""

import hashlib
import tempfile
import time
from base64 import b32encode
from pathlib import Path

import pytest

from catchflow.llm import extraction
from catchflow.llm.extraction import extract_text
from catchflow.llm.html import main_text, parse_page, subtree_hashes
from catchflow.llm.urls import judge_urls, mine_rules
from catchflow.llm.warc import read_archives, write_archives

PAGE = "page_id long, url string, html string"


@pytest.mark.parametrize(
    "html, text",
    [
        ("<article><h1>A &amp; B</h1><p>one\n <b>two</b>\tthree<p>four<br>five</article><footer>x</footer>", "A & B\none two three\nfour five"),
        ("<nav><p>menu</nav><div class='cookie-notice'>ok?</div><main><p>text</p><form>mail</form></main>", "text"),
        ("<article><p>text</p><section id=comments><article><p>me too</article></section></article>", "text"),
        ("<body><p>no article<div>here</div><script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>x -->", "no article\nhere"),
        ("<article><ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>", "a\nb\nc\nd\ne"),
        ("<article><p>1 < 2 &lt; 3 &copy", "1 < 2 < 3 ©"),
        ("<article><p>cut off</p><a hre", "cut off"),
        ("<html class=no-banner><body class='has-sidebar header-fixed'><article class=comments-open><p>text</article>", "text"),
        ("<main id=search role=main><h2 id=search>Search</h2><h3><span id=Comments>Comments</span></h3><p class=notice>text</main>", "Search\nComments\ntext"),
        ("<article><p>text</p><article class=comment><p>me too</article><ul class=share><li>mail</ul></article>", "text"),
        ("<body class=has-sidebar><p>text</p><div class=sidebar>menu</div><h2 class=related>More</h2>", "text"),
        ("<article><p><a title=it's>two</a> <b \"x>three</b> <i class=\"a>b\">four</i></article>", "two three four"),
        ("<article><p>one <a href=\"http://a.org/", "one"), ("<article><p>one <a href='x' class=\"q r=", "one"),
        ("<article><section class=related-work><h2>Related work</h2></section><div class='ad-lib theatre'><p>x</div></article>", "Related work\nx"),
        ("<main><p>x</p><div class=comment-list><p>me too</div><div class=adSlot>buy</div><div id=share_buttons>mail</div></main>", "x"),
        ("", ""), ("plain", "plain"), ("</p></div>", ""), ("<script>never closed", ""),
    ],
)
def test_main_text(html, text):
    assert main_text(parse_page(html), set()) == text


@pytest.mark.parametrize("part", ["<div>", "<a ", "<a b='", "</p>", "<article>", "<p><b>", "<li>", "<a b=\">", "<!", "&", "<"])
def test_bad_markup_is_read_in_one_pass(part):
    """A page of 100,000 nested or unfinished tags takes seconds, not hours."""
    start = time.perf_counter()
    page = parse_page("<article><p>text</p>" + part * 100_000 + '"')
    subtree_hashes(page)
    main_text(page, set())
    assert time.perf_counter() - start < 20


def test_menus_that_link_elsewhere_are_removed(spark):
    """Neither article tags nor telling class names: only what recurs tells."""
    def html(n):
        links = "".join(f"<li><a href=/{k}>{k * 7919 % 1000} stories</a>" for k in range(n, n + 4 + n % 3))
        return f"<div><div><b>Our city today</b></div><ul>{links}</ul></div><div><p>Story {n} tells of {n} cats.<p>It ends {n} times.</div><div>Call us on weekdays</div>"

    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame([(n, f"http://a.org/{n}", html(n)) for n in range(60)], PAGE)).collect()}
    assert found == {n: f"Story {n} tells of {n} cats.\nIt ends {n} times." for n in range(60)}


def test_templates_too_many_to_send_are_shuffled(spark, monkeypatch):
    pages = [(n % 40, f"http://{n % 3}.org/{n}", f"<div><div>Read our offers now</div><p>story {n}") for n in range(90)] + [(7, None, "x " * 300000)] * 2
    pages = spark.createDataFrame(pages, PAGE)
    sent = sorted(map(tuple, extract_text(pages).collect()), key=repr)
    monkeypatch.setattr(extraction, "SENT_SUBTREES", -1)
    assert sorted(map(tuple, extract_text(pages).collect()), key=repr) == sent
    assert (0, "http://0.org/0", "story 0", 7) in sent


def test_what_a_site_repeats_is_removed(spark):
    page = "<div><div>Read our offers</div><p>story {0}</p></div>"
    rows = [(n, f"http://a.org/{n}", page.format(n)) for n in range(30)] + [(99, "http://b.org/", page.format(99)), (100, None, None)]
    found = {r.page_id: (r.text, r.n_chars) for r in extract_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert found[7] == ("story 7", 7)
    assert found[99] == ("Read our offers\nstory 99", 24) and found[100] == ("", 0)
    assert extract_text(spark.createDataFrame([], PAGE)).count() == 0


def test_what_stands_on_some_of_a_sites_pages_is_removed(spark):
    box, letter = "<div><b>Offers</b> of the week</div>", "<p>Write to us if you find a mistake"
    page = "<div><h2>Soup {0}</h2>{1}<ul><li>salt<li>{0} eggs{3}</ul>{2}</div>"
    rows = [(n, f"http://a.org/{n}", page.format(n, box * (n % 5 < 2), letter * (n % 8 == 0), "<li>leek" * (n % 4 == 0))) for n in range(200)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert found == {n: f"Soup {n}\n{n} eggs" + "\nleek" * (n % 4 == 0) for n in range(200)}


def test_copies_of_a_page_keep_their_text(spark):
    bodies = ["<article><h1>Title</h1><p>story</article>", "<div><p>no article</div>"]
    rows = [(n, f"http://{n % 2}.org/?{n}", f"<html><body><nav>{n}</nav><div>{bodies[n % 2]}</div></body></html>") for n in range(60)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert found == {n: ["Title\nstory", "no article"][n % 2] for n in range(60)}


@pytest.mark.parametrize("archive_records", [20000, 7])
def test_archives_read_back_as_written(spark, archive_records):
    rows = [(n, f"http://a.org/{n}", f"<p>page {n} é</p>" * (n + 1)) for n in range(60)]
    rows += [(70, "http://a.org/x\r\ny", rows[5][2]), (71, None, None), (72, "u", ""), (73, "u", "z" * 300000), (None, "u", rows[5][2])]
    path = tempfile.mkdtemp(prefix="archives-") + "/new"
    write_archives(spark.createDataFrame(rows, PAGE).repartition(3), path, "2024-01-01T00:00:00Z", archive_records=archive_records)
    assert len(list(Path(path).glob("part-*"))) >= len(rows) / archive_records
    found = {r.page_id: tuple(r)[1:] for r in read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    first = {}
    for page, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        payload = (html or "").encode()
        digest, before = b32encode(hashlib.sha1(payload).digest()).decode(), first.setdefault(payload, page)
        kind = ("response", None) if before == page else ("revisit", before)
        assert found[page] == (len(payload), digest, *kind)


def test_archives_of_no_pages(spark):
    path = tempfile.mkdtemp(prefix="archives-") + "/new"
    write_archives(spark.createDataFrame([], PAGE), path, "2024-01-01T00:00:00Z")
    assert read_archives(spark, path).count() == 0


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_listed_rules_decide_first_then_mined_ones(spark):
    urls = {
        "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/?q": ("example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "x://y.org/fr/#a://b": ("y.org", "/fr/", "org/fr/", "allow"),
        "http://bad-bets.example.com/x/9": ("bad-bets.example.com", "/x/9", None, "block"),
        "http://bets.example.com/x/9": ("bets.example.com", "/x/9", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    # Made up: only the words "bad" and "bets" together mean a bad page.
    seen = [(f"http://{host}.com/{n}", host == "bad-bets") for n in range(40) for host in ("bad-bets", "bad-luck", "good-bets", "good")]
    mined = mine_rules(spark.createDataFrame([*seen, ("http://bad-bets.com/", None)], "url string, bad boolean"), 0.05, 0.9)
    pages = spark.createDataFrame(list(enumerate(urls)) + [(5, list(urls)[5])], "page_id long, url string")
    found = judge_urls(pages, RULES, mined).collect()
    assert len(found) == len(urls) + 1
    for r in found:
        assert tuple(r)[1:] == list(urls.values())[r.page_id]
    nothing = mine_rules(spark.createDataFrame([], "url string, bad boolean"))
    assert judge_urls(pages.where("false"), RULES, nothing).count() == 0
