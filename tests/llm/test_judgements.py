"""Toxicity on held-out documents, page texts, URL verdicts and chat roles. All texts, urls
and chats are made up for the tests."""

from __future__ import annotations

import html
import itertools
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from hirelake.llm import chat, html_text, queries, shingle_join, toxicity, transcripts, url_reputation
from tests.llm.conftest import words


def test_toxicity_of_held_out_documents(spark, corpus, checkpoint):
    rows = [(i, " ".join(words(i % 50, 40) + (["xyzzy", "plugh"] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(1200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.score(spark, labelled.drop("toxic"), labelled.select("doc_id", "toxic"), checkpoint)
    held_out = scores.where("held_out").collect()
    assert held_out and sum(r.predicted == (r.doc_id % 5 == 0) for r in held_out) >= 0.95 * len(held_out)
    unlabelled = toxicity.score(spark, corpus, labelled.select("doc_id", "toxic").limit(0), checkpoint).collect()
    assert len(unlabelled) == corpus.count() and all(0 <= r.score <= 1 for r in unlabelled)


def test_every_sequence_scores(spark, checkpoint):
    """More sequences than a table of two million cells holds, and endings never seen."""
    rows = [(" ".join(f"{i:04x}{j:03x}{(i * 7919 + j * 104729) % 65521:04x}" for j in range(400)), i % 2) for i in range(1000)]
    rows += [("plughs " * 3 + "common", 1)] * 30 + [("common", 0)] * 30
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"), checkpoint)
    assert model.selectExpr("sum(size(seen))").first()[0] > 1 << 21
    windows, _ = toxicity._windows(["plughx", rows[0][0].split()[0]])
    grams, contexts = (toxicity._hashed(x).tolist() for x in (windows, windows[:, :-1]))
    found = {r.context: r for r in model.where(model["context"].isin(contexts)).collect()}
    assert all(gram in found[context].seen for gram, context in zip(grams[7:], contexts[7:])) and grams[5] not in found[contexts[5]].seen
    want = sum(found[context].seen[gram] for gram, context in zip(grams[:5], contexts)) + found[contexts[5]].unseen - toxicity.LEAST_EVIDENCE * toxicity.UNIT
    found = toxicity.word_evidence(spark.createDataFrame([("plughx, Plughx",)], "text string"), model).collect()
    assert [r.evidence for r in found] == [want]


def test_only_words_that_may_count_are_scored_exactly(spark, checkpoint):
    rows = [(" ".join(words(i % 50, 40) + ["xyzzy"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(500)]
    docs = spark.createDataFrame(rows, "text string, toxic int")
    likely = {r.word for r in toxicity.likely_words(docs, toxicity.fit(docs, checkpoint)).collect()}
    every = {word for text, _ in rows for word in text.split()}
    assert "xyzzy" in likely and likely <= every and len(likely) < len(every) / 2


def test_words_take_few_texts_of_a_batch_at_a_time():
    texts = [" ".join(words(i, 700)) for i in range(40)]
    batch = pa.RecordBatch.from_pydict({"text": [texts[i % 40] for i in range(5000)], "toxic": [i % 2 for i in range(5000)]})
    for take in (toxicity._count, toxicity._distinct_words):
        tracemalloc.start()
        assert sum(len(found) for found in take([batch])) > 10_000
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < batch.nbytes


def test_labels_of_ids_that_filters_confuse(spark):
    """Ids that share a place in the filters, with another label or none."""
    far = 1 << shingle_join.FILTER_BITS
    labels = [(1, 1), (1 + far, 0), (2, 0), (3, 1), (4, 1), (4 + 2 * far, 1), (5, 0), (9, 1)]
    ids = [1, 1 + far, 2, 2 + far, 3, 3, 4, 4 + 2 * far, 5 + far, 6, None]
    docs = spark.createDataFrame([(i, f"word{n} common") for n, i in enumerate(ids)], "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")

    def sums(counted):
        return {tuple(r) for r in counted.groupBy("gram").sum("toxic", "ordinary").collect()}

    plain = docs.join(labels, "doc_id").select("text", "toxic").mapInArrow(toxicity._count, toxicity.GRAMS)
    assert sums(toxicity.count_labelled(docs, labels)) == sums(plain)


def test_models_equal_a_plain_calculation(spark, checkpoint):
    """Both Kneser-Ney models, counted with dictionaries from texts made up for the test."""
    pick = random.Random(3)
    rows = [(" ".join(pick.choice(("spam", "spa", "ham", "hamster", "größe", "am")) for _ in range(pick.randint(0, 6))), i % 3 % 2)
            for i in range(40)]
    counts = Counter()
    for text, toxic in rows:
        for word in set(text.split()):
            padded = "\0" * 5 + word + " "
            counts.update((padded[i:i + 6], toxic) for i in range(len(word) + 1))
    grams = {gram for gram, _ in counts}
    units = {}
    for gram in grams:
        peers = [g for g in grams if g[:5] == gram[:5]]
        endings = [g[2:] for g in grams if g[2:5] == gram[2:5]]
        every = sum(counts[g, k] for g in peers for k in (0, 1))
        shared = (counts[gram, 0] + counts[gram, 1] - toxicity.DISCOUNT
                  + toxicity.DISCOUNT * len(peers) * endings.count(gram[2:]) / len(endings)) / every
        likely, left = [], []
        for k in (0, 1):
            n, kinds = sum(counts[g, k] for g in peers), sum(counts[g, k] > 0 for g in peers)
            left.append((toxicity.SHARED_WEIGHT + toxicity.DISCOUNT * kinds) / (n + toxicity.SHARED_WEIGHT))
            likely.append(max(counts[gram, k] - toxicity.DISCOUNT, 0) / (n + toxicity.SHARED_WEIGHT) + left[k] * shared)
        units[gram] = (math.log(likely[1] / likely[0]), math.log(left[1] / left[0]))
    model = {r.context: r for r in toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"), checkpoint).collect()}
    assert sum(len(r.seen) for r in model.values()) == len(units)
    for gram, (seen, unseen) in units.items():
        points = np.array([[ord(c) for c in gram]])
        row = model[toxicity._hashed(points[:, :-1])[0]]
        assert abs(row.seen[toxicity._hashed(points)[0]] / toxicity.UNIT - seen) < 1e-5
        assert abs(row.unseen / toxicity.UNIT - unseen) < 1e-5


def test_main_text():
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='sidebar'><p>Side, bar</p></div>"
            "<article><h1>Head &amp; line</h1><p>First,\n  part<br>of it<p>Second <b>one</b>.</p><script>x('</p>')</script></article>"
            "<div id='comments'><p>Nice, really nice, thanks</p></div><footer>&copy;</footer></body></html>")
    assert html_text.main_text(page) == "Head & line\nFirst, part of it\nSecond one."
    assert [html_text.main_text(x) for x in (None, "", "<p", "<nav>Menu</nav>", "<div>plain</div>")] == ["", "", "", "", "plain"]


def test_names_do_not_drop_the_article():
    text = "<p>A long, plain paragraph of the article.</p>" * 3
    want = "\n".join(["A long, plain paragraph of the article."] * 3)
    rest = "<div class='comments'><p>Nice, really nice.</p></div><div class='ad'>Buy</div>"
    for page in (f"<html class='no-cookies'><body class='has-sidebar'>{text}{rest}</body></html>",
                 f"<body><article class='post comments-open'>{text}{rest}</article></body>",
                 f"<main id='menu-main'>{text}</main>{rest}", f"<div class='with-sidebar'><div>{text}</div>{rest}</div>",
                 f"<article>{text}<div id='comments'>{'<p>Nice, really nice, thanks for it.</p>' * 5}</div></article>"):
        assert html_text.main_text(page) == want


def test_short_sections_stay():
    long, short = "A long paragraph, with commas, of the first section.", "The end."
    sections = f"<section>{f'<p>{long}</p>' * 20}</section><section><div><p>{short}</p></div></section>"
    links = "<div><p><a href='/'>Another page</a></p></div>"
    for page in (f"<body><article>{sections}</article>{links}</body>", f"<main><div>{sections}</div></main>",
                 f"<body><div>{sections}{links}</div></body>"):
        assert html_text.main_text(page) == "\n".join([long] * 20 + [short])


def test_comments_and_notices_stay_out_and_plain_text_in():
    text = "<p>A paragraph.</p>" * 3
    comments = "<div class='comments'>{}</div>".format("<div class='comment'><p>Nice, really nice, thanks for it.</p></div>" * 20)
    wordpress = "<ol class='comment-list'><li><article class='comment-body'><p>Nice, thanks, really.</p></article></li></ol>" * 9
    want = "\n".join(["A paragraph."] * 3)
    for page in (f"<article>{text}</article>{comments}", f"<article>{text}{comments}</article>", f"<div>{text}</div>{comments}",
                 f"<div class='widget'><article>{text}</article></div>{wordpress}",
                 f"<article>{text}</article><div><p>Subscribe to our newsletter, it is free, weekly, and short.</p></div>"):
        assert html_text.main_text(f"<body>{page}</body>") == want
    plain = f"<body><div>{text}</div><div>The end of it.</div><div><a href='/'>Next page</a></div></body>"
    assert html_text.main_text(plain) == f"{want}\nThe end of it."
    assert html_text.main_text(f"<div class='comments'>{text}</div>") == want  # the page's only text


def test_pages_equal_their_article_elements(spark, data_root):
    """Every given page has one article element, whose blocks are its text."""
    pages = queries.page_texts(spark, f"{data_root}/sf0.001").join(
        spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").select("page_id", "html"), "page_id").collect()
    for page in pages:
        article = re.search(r"<article[^>]*>(.*)</article>", page.html or "", re.S)
        if article:
            inner = re.sub(r"(?s)<(script|style|aside|nav|form)\b.*?</\1>|<!--.*?-->", "", article[1])
            words = html.unescape(re.sub(r"<[^>]*>", " ", inner)).split()
            assert "".join(page.text.split()) == "".join(words), page.page_id


def test_registered_url_rules(spark, tmp_path):
    """Rules compared with a plain reading of them; the last fitting one in order of length wins."""
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    hosts = ["org", "a.org", "example.org", "www.example.org", "myexample.org", "b.com", "com", "a.net"]
    urls = [f"https://{host}{path}" for host in hosts for path in ("", "/", "/es/1", "/en/12", "/en/2", "/fr/x", "/de/", "/de")]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.page_id: r for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    for i, url in enumerate(urls):
        host, slash, path = url.removeprefix("https://").partition("/")
        fitting = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and (slash + path).startswith(p)]
        _, name, verdict = max(fitting, default=(0, None, found[i].verdict))
        assert (found[i].rule, found[i].verdict) == (name, verdict), url


def test_url_verdicts(spark):
    rules = [url_reputation.Rule("allow", "org"), url_reputation.Rule("block", "a.org", "/x/")]
    urls = ["http://A.org/x/1?q#f", "https://b.a.org/y", "http://aorg/", None, "no scheme", "http://bad.com#/x"]
    urls += ["http://bad.com/p"] * 60 + ["http://good.com/p"] * 60
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int("bad" in (u or ""))) for i, u in enumerate(urls)], "page_id long, bad int")
    found = {r.page_id: r for r in url_reputation.judge(pages, outcomes, rules).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(6)] == [
        ("a.org", "/x/1", "a.org/x/"), ("b.a.org", "/y", "org/"), ("aorg", "/", None), ("", "", None), ("", "", None),
        ("bad.com", "", None)]
    assert [found[i].verdict for i in (0, 1, 5, 70)] == ["block", "allow", "block", "allow"]


def test_missing_roles_are_recovered(spark):
    rows = [(c, t, None if (c + t) % 7 == 0 else ("user", "assistant")[t % 2], "Why is that?" if t % 2 == 0 else "Because. " * 20)
            for c in range(40) for t in range(4)]
    rows += [(99, t, ("human", "bot")[t % 2], f"turn {t}") for t in range(2500)]  # longer than a stretch
    rows += [(None, None, None, None), (98, 0, None, "User: hi"), rows[0]]
    found = chat.render(chat.recover_roles(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    found = found.collect()
    assert len(found) == len(rows) - 1
    assert all(r.role == ("user", "assistant")[r.turn % 2] for r in found if r.turn is not None)
    assert next(r for r in found if r.conv_id == 98).rendered == "<|user|>\nhi\n<|end|>\n"


def test_transcripts_are_split_into_turns(spark):
    """Conversations made up for the test; one turn in eight loses its marker."""
    rows = [(c, t, ("user", "assistant")[t % 2], "Why is that?" if t % 2 == 0 else "Because.\nIt is so, and it was so before.")
            for c in range(100) for t in range(6)]
    built = queries.chat_transcripts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = transcripts.split_turns(built.drop("spoken_by")).collect()
    want = {(c, t, role, text) for c, t, role, text in rows}
    assert len(want & {(r.conv_id, r.turn, r.role, r.text.strip()) for r in found}) >= 0.98 * len(want)
    texts = spark.createDataFrame([("User: hi\nAssistant: hello\nthere",), (None,)], "text string")
    turns = chat.render(transcripts.split_turns(texts)).collect()
    assert [r.rendered for r in turns][:2] == ["<|user|>\nhi\n<|end|>\n", "<|assistant|>\nhello\nthere\n<|end|>\n"] and len(turns) == 3


def test_transcript_states_are_the_likeliest():
    """The path found for a few lines against all possible paths."""
    random_state = np.random.default_rng(5)
    goes_on, role = np.arange(6) % 2 == 1, np.arange(6) // 2
    possible = ~goes_on[None, :] | (role[:, None] == role[None, :])
    for lines in (1, 2, 3, 4, 4, 4):
        with np.errstate(divide="ignore"):
            start, step = np.log(random_state.random(6) * ~goes_on), np.log(random_state.random((6, 6)) * possible)
        look = np.log(random_state.random((6, transcripts.LOOKS)))
        markers, looks = random_state.integers(0, 4, lines), random_state.integers(0, transcripts.LOOKS, lines)

        def score(path: tuple[int, ...]) -> float:
            seen = sum(transcripts._SEEN_MARKER[s, m] + look[s, x] for s, m, x in zip(path, markers, looks))
            return start[path[0]] + sum(step[a, b] for a, b in zip(path, path[1:])) + seen

        best = max(itertools.product(range(6), repeat=lines), key=score)
        assert tuple(transcripts._decode(markers, looks, (start, step, look))) == best


def test_repeated_turns_count_once(spark):
    rows = [(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, 1, "assistant", "Hi"), (1, 1, "assistant", None), (None, None, None, None)]
    found = queries.chat_transcripts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: r.text.count("Hi") for r in found} == {1: 2, None: 0}
