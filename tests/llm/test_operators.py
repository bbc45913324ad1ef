"""The corpus operators on small rows made up for the tests: chat turns, contacts, pages and notices are invented."""

import random
import time

import numpy as np

from qcgate.llm import chat_format, decontamination, license_scan, line_quality, mixing, page_text, personal_data, quality_classifier, url_filter
from qcgate.llm.license_notices import TEMPLATES


def test_url_rules_and_model(spark):
    urls = [f"http://shop{i}.example.com/en/{i}" for i in range(60)] + [f"https://www.news{i}.com/read/{i}" for i in range(60)]
    odd = [None, "no host", "", "HTTP://WWW.Example.COM/en/a?b#c", "x://a.net/es/1", "x://good.org/read/5", "x://shop.org/en/5"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(odd + urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(5)] == [
        ("", "", None), ("", "", None), ("", "", None), ("www.example.com", "/en/a", "www.example.com/en/"), ("a.net", "/es/1", "net/es/"),
    ]
    assert [got[i].verdict for i in range(7)] == ["block", "block", "block", "allow", "block", "allow", "block"]
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_url_model_grows_with_the_urls(spark):
    draw = random.Random(3)
    paths = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=60)) for _ in range(2500)]
    urls = spark.createDataFrame([(p, i % 2 == 0, 3) for i, p in enumerate(paths)], "address string, rejected boolean, n long")
    weights, _ = url_filter.gram_weights(urls, url_filter.UrlModelSettings())
    grams = {p[max(0, end - size) : end] for p in paths for end in range(2, 61) for size in range(1, 7)}
    assert weights.count() == len(grams) > 300_000


def test_snapshots_collapse_into_the_longest(spark):
    turns = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", "bye"), (None, None)]
    rows = [(c, t, *turns[t], 1) for c, n in ((1, 2), (2, 4), (3, 4), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "bye", 1), (5, 0, "user", "bye", 1), (None, 0, "user", "lost", 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_turns int")
    for size in (256, 2):
        found = chat_format.format_conversations(table, size).orderBy("conv_id", "part").collect()
        assert {(r.conv_id, r.n_turns) for r in found} == {(2, 4), (5, 1)}
        whole = "".join(r.text for r in found if r.conv_id == 2)
        assert whole.count("<|im_end|>") == 4 and whole.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|>")


def test_classifier_on_held_out_documents(spark):
    draw = random.Random(1)
    good = lambda: " ".join(draw.choices(["river", "stone", "light", "green", "walks", "under"], k=40))
    bad = lambda: " ".join(draw.choices(["CHEAP!!", "BUY$$$", "river", "NOW!!"], k=40))
    rows = [(i, good() if i % 3 else bad(), None if i % 7 == 0 else "s", "en") for i in range(600)]
    documents = spark.createDataFrame(rows + [(1000, None, None, None), (1001, " ", "s", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    model = quality_classifier.train_quality_model(documents, labels)
    found = {r.doc_id: r.kept for r in quality_classifier.score_quality(documents, model).collect()}
    assert np.mean([found[i] == (i % 3 > 0) for i in range(300, 600)]) > 0.98
    assert not found[1000] and not found[1001]
    assert quality_classifier.train_quality_model(documents, labels.limit(0)) is None
    assert quality_classifier.score_quality(documents, None).where("kept").count() == 600


def test_schedule_stays_within_one_block_of_the_true_weights():
    weights = {"a": 5.0, "b": 3.3, "c": 1.1, "d": 0.01, "e": 1 / 3}
    whole, period, slots = list(mixing.whole_weights(weights).values()), 200, 20_000
    found = [x for first in range(0, slots, period) for x in mixing.schedule(whole, first, first + period)]
    assert [slot for slot, _, _ in found] == list(range(slots))
    owner, block = np.array([x[1] for x in found]), np.array([x[2] for x in found])
    for i, weight in enumerate(weights.values()):
        assert (block[owner == i] == np.arange((owner == i).sum())).all()
        assert np.abs(np.cumsum(owner == i) - np.arange(1, slots + 1) * weight / sum(weights.values())).max() < 1


def test_mixture_keeps_every_row(spark):
    rows = [(i, ["a", "b", None][i % 3], "x" * (i % 50)) for i in range(500)] + [(7, "a", None)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, slots string")
    found = mixing.interleave(documents, mixing.F.length("slots"), block_size=200).collect()
    assert sorted((r.doc_id, str(r.slots)) for r in found) == sorted((i, str(s)) for i, _, s in rows)
    owners = {}
    for r in found:
        assert owners.setdefault(r.mix_slot, r.source) == r.source
    assert mixing.interleave(documents.limit(0), mixing.F.length("slots")).count() == 0
    # Without ids, and with copies, the order of the texts is the same on any partitioning.
    same = documents.withColumn("doc_id", mixing.F.lit(None).cast("long"))
    orders = [[(r.mix_slot, r.slots) for r in mixing.interleave(x, mixing.F.length("slots"), block_size=50).collect()] for x in (same, same.repartition(7))]
    assert sorted(orders[0], key=str) == sorted(orders[1], key=str)


def test_personal_data_and_revealing_terms(spark):
    rows = [(i, f"w{i} bluefalcon v{i} jo.x@ex.org u{i} today") for i in range(6)] + [(10 + i, "today as ever") for i in range(40)]
    rows += [(60, "éé 10.0.0.256 1.2.3.4 and 4111 1111 1111 1111 or +1 (202) 555-0101."), (61, None), (62, "BlueFalcon wrote today")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.pii_spans] for r in personal_data.find_personal_data(documents).collect()}
    assert found[60] == [(14, 1, 21), (26, 2, 45), (49, 3, 66)] and found[61] == [] and found[10] == []
    clean = {r.doc_id: r.text for r in personal_data.sanitise(documents).collect()}
    assert clean[0] == "w0 <NAME> v0 <EMAIL> u0 today" and clean[62] == "<NAME> wrote today" and clean[61] is None
    assert clean[60] == "éé 10.0.0.256 <IP> and <CARD> or <PHONE>."
    assert personal_data.find_personal_data(documents.limit(0)).count() == 0


def test_license_phrases_and_notices(spark):
    rows = [(1, "Released under the MIT License."), (2, "x " * 50 + TEMPLATES[2][1].upper()), (3, None), (4, "cc"), (5, "by the apache")]
    rows += [(10 + i, "some words of any text") for i in range(30)]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(found[1])[1:7] == (5, 1, 3, 3, "mit", "mit")
    assert (found[2].base_labels, found[2].labels, found[2].n_words) == ("", "bsd", 50 + len(TEMPLATES[2][1].split())) and found[2].score > 0.9
    assert all(tuple(found[i])[2:] == (0, None, None, "", "", 0.0) for i in (3, 4, 5, 10))


def test_common_notices_and_many_in_one_text(spark):
    rows = [(i, f"file {i} " + TEMPLATES[0][1]) for i in range(20)] + [(100 + i, "some words of any text") for i in range(40)]
    rows += [(200, " and more words ".join(t[1] for t in TEMPLATES))]
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == "mit" for i in range(20)) and found[100] == ""
    assert found[200] == ",".join(sorted({t[0] for t in TEMPLATES}))


def test_template_is_removed_from_pages(spark):
    page = "<head><title>t</title></head><body><nav>menu</nav><div><p>Follow us &amp; more</p></div><article><h1>T{0}</h1><p>a  b{0}<p>c<br>d{0} &lt;e</article><footer>f</footer>"
    rows = [(i, "http://a.org/", page.format(i)) for i in range(20)] + [(50, None, None), (51, "x", "plain <b>text</b>")]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "T3\n\na b3\n\nc d3 <e" and found[50] == "" and found[51] == "plain text"


def test_repeated_boxes_around_the_article_are_removed(spark):
    box, own = "<div><b>Read on</b> every morning</div>", "<div>Day {0}</div>"
    page = f"<main>{box}{own}<article><h1>Moon {{0}}</h1>{box}</article>{box}</main>"
    rows = [(i, "http://a.org/", page.format(i)) for i in range(20)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Day {i}\n\nMoon {i}\n\nRead on every morning" for i in range(20)}


def test_broken_pages_take_linear_time():
    """Pages of about a megabyte, broken on purpose."""
    n = 150_000
    pages = ["<a " * n, "<a>" * n + "x", "<b>" * n + "</i>" * n, '<a =">" ' * n, "</x " * n, "<script " * n, "<i><div>" + "<b>" * n + "</i>" * n, "<p><b>" * n, "<!-" * n, "<a ='" * n]
    start = time.monotonic()
    for page in pages:
        root = page_text.parse(page)
        page_text.hash_subtrees(root)
        page_text.main_text(root, set())
    assert time.monotonic() - start < 60
    text = lambda page: page_text.main_text(page_text.parse(page), set())
    assert text("<p title=it's>a</p><p title='x>y'>b<p class=\"open>c</p>d<a href='cut") == "a\n\nb\n\nc\n\nd"


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><div><p>Follow us</p></div>{0}</body>"
    article, plain = "<article><h1>Moon</h1><p>It rose.</p></article>", "<h1>Moon</h1><p>It rose.</p>"
    rows = [(100 * k + i, f"http://{k}.org/", page.format(copy if i < 20 else f"{kind}Day {i}</{kind[1:]}")) for k, copy, kind in ((1, article, "<article>"), (2, plain, "<p>")) for i in range(35)]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[103] == found[203] == "Moon\n\nIt rose." and found[130] == found[230] == "Day 30"


def test_wrappers_of_the_article_are_kept():
    text = lambda page: page_text.main_text(page_text.parse(page), set())
    article = "<article><p>It rose.</p></article><div class='sidebar'>Latest</div><nav>Menu</nav>"
    assert text(f"<div class='layout has-sidebar'>{article}</div>") == text(f"<form id=page>{article}<button>Go</button></form>") == "It rose."
    assert text("<form><h1>Moon</h1><p>It rose.</p><select><option>en</select></form>") == "Moon\n\nIt rose."
    assert text("<p>It rose.</p><form>Your name</form><div class='comments'><p>First!</p></div>") == "It rose."


def test_line_labels_and_base_figures(spark):
    draw = random.Random(4)
    line = lambda: " ".join(draw.choices(["river", "stones", "quiet", "under", "light", "walks", "green", "they", "and"], k=9)) + "."
    rows = [(i, "\n".join(line() for _ in range(6))) for i in range(60)]
    rows += [(100 + i, "\n".join(f"BUY$$$ NOW!! ###{i}{j} CHEAP***" for j in range(9))) for i in range(60)] + [(300, None), (301, "a b c d e f\na b c d e f")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in rows[:-2] if i % 2], "doc_id long, quality int")
    found = {r.doc_id: r for r in line_quality.judge_lines(documents, line_quality.train_line_model(documents, labels)).collect()}
    assert all(found[i].kept for i in range(0, 60, 2)) and not any(found[100 + i].kept for i in range(0, 60, 2))
    assert tuple(found[300])[1:8] == (0, 0, 0, 0, 0, True, False) and tuple(found[301])[1:7] == (12, 12, 0, 1, 12, True)


def test_short_benchmark_items_in_long_documents(spark):
    draw = random.Random(8)
    text = lambda n: " ".join(f"w{draw.randrange(50_000)}" for _ in range(n))
    items = [(i, text(1 + i % 12)) for i in range(120)]
    rows = [(i, f"{text(1500)} {item} {text(1500)}") for i, item in items] + [(500 + i, text(2000)) for i in range(20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contained_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    words = {i: t.split() for i, t in rows}
    grams = lambda ws, k: {tuple(ws[j : j + k]) for j in range(len(ws) - k + 1)}
    expected = set()
    for i, item in items:
        own = item.split()
        k = min(5, len(own))
        need = grams(own, k)
        expected |= {(d, i) for d, ws in words.items() if 100 * len(need & grams(ws, k)) >= 75 * len(need)}
    assert pairs == expected and {(i, i) for i in range(120)} <= pairs


def test_benchmark_items_in_long_documents(spark):
    draw = random.Random(2)
    text = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([14, 30, 60, 200])]
    rows = [(i, f"{text(4000)} {items[i][1].upper().replace('W', 'w')} {text(9000)}") for i in range(4)] + [(9, text(3000)), (10, None), (11, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items + [(7, None), (8, "")], "item_id long, text string")
    found = decontamination.find_contained_items(documents, benchmark)
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found.collect()) == [(i, i, 1.0) for i in range(4)]
    assert sorted(r.doc_id for r in decontamination.remove_contaminated(documents, benchmark).collect()) == [9, 10, 11]
