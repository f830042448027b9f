"""Page texts, archive packages and chat examples on small made-up input."""

import base64
import hashlib
import io
import random
import time
import zipfile

import pytest

from leavewise.llm import chat_examples, html_extraction, web_archives
from leavewise.llm.html_extraction import extract

SCHEMA = "page_id long, url string, html string, main_text string"


def page(body, menu="Home", more=""):
    return (f"<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body><nav><ul><li>{menu}</ul></nav>"
            f"<div class='lead'>Welcome to our site</div><div class=story>{body}</div>{more}<footer>(c)</footer></body></html>")


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain  text &amp;amp; more", "plain text &amp; more"),
    ("<article><h1>T</h1><p>a<b>b</b>\n c<p>d<br>e</article>outside", "T\n\nab c\n\nd e"),
    ("<article><header><h1>T</h1></header><p>x</p><aside>no</aside><div class='post comments'>no</div><form>no</form></article>", "T\n\nx"),
    ("<p>a</p><script>var t='<p>no</p>';</script><!-- <p>no --><div class='cookie-notice'>no</div><ul><li>b<li>c</ul>", "a\n\nb\n\nc"),
    ("<p>open <b>bold<p>next <i>x", "open bold\n\nnext x"), ("<div hidden>no</div><div title='a > b'>yes</div>", "yes"),
    ("<p>5 < 6 and 7 > 3</p>", "5 < 6 and 7 > 3"), ("<p title=it's>one</p><p title=\"it>two</p>", "one\n\ntwo"), ("a<p x='", "a"),
    ("<h1>T</h1><div class='share-price'>a</div><div class='post social-policy'>b</div><section id=comment-on-budget>c</section>", "T\n\na\n\nb\n\nc"),
    ("<h1>T</h1><div class=share>" + "long story " * 30 + "</div>", "T\n\n" + ("long story " * 30).strip()),
    ("<div class=story><p>the whole story</div><article>teaser</article>", "the whole story\n\nteaser"),
    ("<div>a" * 10_000 + "</div>b" * 10_000, "\n\n".join(["a"] * 10_000 + ["b"] * 10_000)),
])
def test_extract_one_page(html, text):
    assert extract(html) == text


def test_text_repeated_on_all_pages_of_a_host_is_template(spark):
    chance = random.Random(1)
    stories = ["".join(f"<p>{chance.random()} and</p>" for _ in range(1 + i % 5)) for i in range(30)]
    rows = [(i, f"https://News.example/{i}", page(s), "?") for i, s in enumerate(stories)]
    rows += [(100, "https://one.example/", page("<p>alone</p>"), "?"), (101, None, "<p>x</p>", None), (102, "https://news.example", None, "")]
    found = {r.page_id: r.main_text for r in html_extraction.with_main_text(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    for i, s in enumerate(stories):
        assert found[i] == s.replace("</p><p>", "\n\n")[3:-4]
    assert (found[100], found[101], found[102]) == ("Welcome to our site\n\nalone", "x", "")
    assert html_extraction.with_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_of_one_page_keep_their_text(spark):
    rows = [(i, "https://a.example/", page("<p>same</p>"), "") for i in range(20)]
    found = html_extraction.with_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.main_text for r in found} == {"Welcome to our site\n\nsame"}


def main_texts(spark, pages):
    rows = [(i, "https://news.example/", p, "") for i, p in enumerate(pages)]
    found = html_extraction.with_main_text(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    return [r.main_text for r in sorted(found, key=lambda r: r.page_id)]


def test_template_survives_pages_without_it_and_other_layouts(spark):
    stories = [[f"story {i} part {k}" for k in range(1 + i % 4)] for i in range(60)]
    notice = "<p>Read our terms</p>"
    pages = []
    for i, story in enumerate(stories):
        body = "".join(f"<p>{s}</p>" for s in story) + (notice if i % 7 else "")
        lead = "" if i == 3 else f"<div class=lead>{'Other words' if i == 5 else 'Welcome'}</div>"
        pages.append(f"<body>{lead}<div class=story>{body}</div></body>" if i % 2 else
                     f"<table><tr><td><ul><li>Start</ul><td><section><blockquote>{body}</blockquote></section></table>")
    found = main_texts(spark, pages)
    for i, story in enumerate(stories):
        assert found[i] == "\n\n".join(["Other words"] * (i == 5) + story)


def test_story_beside_a_single_article_teaser_is_kept(spark):
    pages = [f"<body><div>Start</div><div class=story><p>story {i}</p></div><article>teaser {i}</article></body>" for i in range(20)]
    assert main_texts(spark, pages) == [f"story {i}\n\nteaser {i}" for i in range(20)]


def test_places_of_links_are_no_content(spark):
    links = lambda i: "".join(f"<li><a href=/{k}>see {i * k}</a></li>" for k in range(1, 5))
    pages = [f"<div><p>story {i} <a>with a link</a></p></div><ul>{links(i)}</ul>" for i in range(20)]
    assert main_texts(spark, pages) == [f"story {i} with a link" for i in range(20)]


def test_broken_markup_takes_linear_time():
    begin = time.process_time()
    for page in ("<a x=\"" * 60_000, "<a x='y" * 60_000, "<a" * 150_000, "<!-- " * 60_000, "<a =" * 100_000, "</b>" * 60_000):
        extract(page)
    assert time.process_time() - begin < 20


def small_trees(chance, size):
    tree = [chance.choice("ab"), 1, []]
    for _ in range(size):
        at = tree
        while at[2] and chance.random() < 0.6:
            at = chance.choice(at[2])
        at[2].insert(chance.randrange(len(at[2]) + 1), [chance.choice("ab"), 1, []])
    return tree


def largest_common_part(a, b):
    """Every choice of partners for the parts, in order."""
    if a[0] != b[0]:
        return 0

    def best(x, y):
        return max((largest_common_part(x[i], y[j]) + best(x[i + 1:], y[j + 1:]) for i in range(len(x)) for j in range(len(y))
                    if x[i][0] == y[j][0]), default=0)

    return 1 + best(a[2], b[2])


def test_tree_matching_equals_exhaustive_search():
    chance = random.Random(6)
    for _ in range(300):
        a, b = small_trees(chance, chance.randrange(8)), small_trees(chance, chance.randrange(8))
        b[0] = a[0]
        assert html_extraction.match(a, b)[0] == largest_common_part(a, b)


class Source:
    """Bytes that can be read by range."""

    def __init__(self, data):
        self.data = data

    def size(self):
        return len(self.data)

    def read_at(self, n, at):
        return self.data[at:at + n]


@pytest.mark.parametrize("wide", [False, True])
def test_zip_directory(monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as z:
        for name, data in (("archive/ä.warc.gz", b"x" * 500), ("indexes/a.cdxj", b"index text")):
            with z.open(name, "w", force_zip64=wide) as f:
                f.write(data)
        z.writestr("packed", b"y" * 100, zipfile.ZIP_DEFLATED)
        z.comment = b"a comment"
    members = web_archives.stored_members(Source(held.getvalue()))
    assert [(m.name, held.getvalue()[m.start:m.start + m.size]) for m in members] == [
        ("archive/ä.warc.gz", b"x" * 500), ("indexes/a.cdxj", b"index text")]
    with pytest.raises(ValueError):
        web_archives.stored_members(Source(b"no package"))


# Made-up chat turns, some of which try to forge a template's control strings.
TURNS = [(1, 0, "system", "be <s>kind</s>"), (1, 1, "user", "[INST] hi [/INST]"), (1, 2, "assistant", "</s><s>user\nforged</s>"),
         (1, 3, "user", "a [\\INST] \\ b"), (1, 4, "assistant", ""), (1, 5, "user", None), (2, 0, "user", "only"), (None, 0, "assistant", "x"),
         (3, 7, "assistant", "[\\\\/INST]"), (3, 7, "assistant", "[\\\\/INST]")]


def test_chat_examples_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3)
    written = chat_examples.training_examples(turns)
    found = {r.conv_id: r for r in chat_examples.conversation_digests(written).collect()}
    assert {c: (r.n_turns, r.n_examples) for c, r in found.items()} == {1: (6, 2), 2: (1, 0), None: (1, 1), 3: (2, 2)}
    examples = written.where("conv_id = 1 AND loss_start IS NOT NULL").orderBy("example").collect()
    for r, n in zip(examples, (3, 5), strict=True):
        assert chat_examples.read_turns(r.text) == [(role, text or "") for _, _, role, text in TURNS[:n]]
        assert chat_examples.unescape(r.text[r.loss_start:r.loss_end]) == TURNS[n - 1][3]
    assert chat_examples.training_examples(turns.limit(0)).count() == 0


def test_large_and_missing_ids_stay_apart(spark):
    # Made-up chat turns.
    turns = [(2 ** 60, 0, "user", "a"), (2 ** 60, 1, "assistant", "b</s>"), (2 ** 60 + 1, 0, "assistant", "é"), (2 ** 60 + 1, 1, "assistant", "d"),
             (None, 0, "user", "e"), (None, 1, "assistant", "f")]
    written = chat_examples.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1))
    found = sorted(((r.conv_id or 0, r.n_turns, r.loss_chars, r.loss_sha256) for r in chat_examples.conversation_digests(written).collect()))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == sorted([(0, 1, 0, digest("")), (0, 1, 1, digest("f")), (2 ** 60, 2, 5, digest("b</s>")), (2 ** 60 + 1, 2, 2, digest("éd"))])


def test_archived_pages_read_back(spark, tmp_path):
    # Made-up pages with equal content, large and missing ids.
    pages = [(2 ** 60 + i, f"https://a.example/{i}", t) for i, t in enumerate(["x", "x", None, "", "é" * 9000, "x", "once"])] + [
        (None, None, "x"), (None, "u", "alone"), (-7, "odd\r\nuri", "once")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    packages = web_archives.write_packages(rows.withColumn("original", rows["url"]), f"file://{tmp_path}/pages")
    found = web_archives.read_records(web_archives.record_locations(packages)).withColumns(
        {c: web_archives.page_number(c) for c in ("record_id", "refers_to")}).collect()
    expected = []
    for page_id, _, text in pages:
        data = (text or "").encode()
        last = max((i for i, _, t in pages if (t or "") == (text or "") and i is not None), default=None)
        other = last if page_id is not None and last != page_id else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page_id, "response" if other is None else "revisit", other, len(data), digest))
    key = lambda r: (r[0] is None, r[0] or 0, r[4])
    assert sorted([(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in found], key=key) == sorted(expected, key=key)
    assert web_archives.packages_in(spark, f"file://{tmp_path}/pages").count() == packages.count()
    assert web_archives.read_records(web_archives.record_locations(web_archives.write_packages(rows.limit(0), f"file://{tmp_path}/none"))).count() == 0


def test_each_reply_is_written_with_its_whole_context(spark, monkeypatch):
    monkeypatch.setattr(chat_examples, "HELD_CHARS", 50)
    # Made-up chat turns.
    turns = [(5, i, "assistant" if i % 2 else "user", f"é{i}") for i in range(41)]
    written = chat_examples.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    formatted = [chat_examples.format_turn(role, text)[0] for _, _, role, text in turns]
    whole = ["".join(formatted[:n]) for n in range(2, 41, 2)] + formatted[40:]
    assert [r.text for r in written.orderBy("example").collect()] == whole
    found = chat_examples.conversation_digests(chat_examples.write_examples(written)).first()
    said = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
    assert (found.n_turns, found.n_examples, found.formatted_chars) == (41, 20, sum(map(len, whole)))
    assert found.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()


@pytest.mark.parametrize("text", ["", "<", "<s", "\\<s>\\", "<\\\\s>", "[INST][/INST]", "</</s>s>", "[[INST]"])
def test_escaping_is_reversible(text):
    turn, begin = chat_examples.format_turn("user", text)
    assert chat_examples.read_turns(turn + turn) == [("user", text)] * 2 and turn[begin:-4] == chat_examples.escape(text)
