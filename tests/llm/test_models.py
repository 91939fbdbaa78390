import numpy as np

from textwatch.llm import html_text, pii, toxicity
from textwatch.llm.spans import overlap_test


def test_toxicity_learns_sentences_from_document_labels(spark, odd_docs):
    rng = np.random.default_rng(2)
    plain = [f"word{k}" for k in range(300)]

    def document(toxic):
        sentences = [" ".join(rng.choice(plain, 8)) for _ in range(int(rng.integers(3, 12)))]
        if toxic:
            sentences[int(rng.integers(len(sentences)))] += f" vile{rng.choice(['', 'ness'])}"
        return ". ".join(sentences) + "."

    labels = [int(k % 4 == 0) for k in range(800)]
    texts = [document(y) for y in labels]
    model = toxicity.fit(texts[:600], labels[:600], [1.0] * 600)
    docs = spark.createDataFrame(list(enumerate(texts[600:])), "doc_id long, text string")
    rows = toxicity.score(docs, model).collect()
    right = [(r["score"] >= 0.3) == bool(labels[600 + r["doc_id"]]) for r in rows]
    assert np.mean(right) > 0.97
    assert all("vile" in texts[600 + r["doc_id"]][r["worst_start"] : r["worst_end"]] for r in rows if r["score"] >= 0.9)
    odd = {r["doc_id"]: r["score"] for r in toxicity.score(odd_docs, model).collect()}
    assert odd[1] == odd[2] == odd[3] == 0.0


def test_personal_data_patterns_and_repeats(spark, odd_docs):
    # Made-up addresses and numbers.
    text = "Mail a.b@mail.example.com_x@y.org, 10.0.0.256 10.0.0.25 or 4111 1111 1111 1111 or +1 (301) 555-0346"
    assert [(k, text[a:b]) for k, a, b in pii.pattern_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("email", "_x@y.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (301) 555-0346"),
    ]
    rng = np.random.default_rng(6)
    number = lambda: f"{rng.integers(200, 999)}-{rng.integers(1000, 9999)}"
    twice = lambda before, n, between, after: f"{before} {n} {between} {n} {after}"
    train = [twice("call +1 (301)", number(), "today, I repeat +1 (301)", "please") for _ in range(300)]
    train += [twice("part", number(), "was sold and part", "too") for _ in range(300)]
    field = pii.fit(train)

    def last_is_phone(text):
        return field.probabilities(pii.marked_tokens([text]))[-1][pii.LABELS.index("phone")]

    # The last number stands in a context that says nothing; only its first mention tells.
    assert last_is_phone("call +1 (301) 555-0346 now. Later we rang 555-0346 again") > 0.8
    assert last_is_phone("part 555-0346 was sold. Later we rang 555-0346 again") < 0.2
    assert 0.2 < last_is_phone("Later we rang 555-0346 again") < 0.8
    # Where the field is sure, it reports what no pattern matches.
    docs = spark.createDataFrame([(1, "call +1 (301)\n555-0346 today, I repeat +1 (301)\n555-0346 please")], "doc_id long, text string")
    row = pii.find_personal_data(docs, field).first()
    assert not row["patterns"] and {s["kind"] for s in row["added"]} == {"phone"}
    assert all(not r["patterns"] and not r["added"] for r in pii.find_personal_data(odd_docs, field).collect())


def test_numbers_in_short_groups_are_linked():
    # Made-up numbers.
    text = "Call +44 20 7946 0958 today. In 2024 it was 020 7946 0958, in 2024 also 020 1234 0111"
    tokens = pii.marked_tokens([text])
    said = lambda node: text[tokens.start[node] : tokens.end[node]]
    assert {(said(a), said(b)) for a, b in tokens.skip} == {("20", "020"), ("7946", "7946"), ("0958", "0958,")}
    assert len(tokens.skip) == 3


def test_blocks_and_labels_of_pages(spark):
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><ul><li>Home<li>News</ul></nav>
    <article><h1>Big&nbsp;story</h1><p>First <b>part</b>
    of it &amp; more<br>goes on<p>Second part</article><div class="comments"><p>Nice post</p></div><footer>&copy; us</footer>"""
    assert [t for _, t in html_text.blocks(page)] == ["T", "Home", "News", "Big story", "First part of it & more goes on", "Second part", "Nice post", "© us"]
    rng = np.random.default_rng(8)
    made = lambda: "<body>" + "".join(f"<p>{' '.join(rng.choice(['sun', 'moon', 'tree', 'lake'], 12))}</p>" for _ in range(20))
    labeller = html_text.BlockLabeller()
    labeller.fit(*html_text.training_set([made() for _ in range(5)]))
    inputs, labels = html_text.training_set([made() for _ in range(5)], 300, seed=99)
    assert np.mean(np.concatenate(labeller.label(inputs)) == np.concatenate(labels)) > 0.97
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<" * 2000)], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html_text.extract_text(pages, labeller).collect()}
    assert texts[1] == "Big story\nFirst part of it & more goes on\nSecond part" and texts[2] == texts[3] == ""


def test_gradient_of_the_block_labeller():
    rng = np.random.default_rng(1)
    model = html_text.BlockLabeller()
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    x, mask = model._padded([rng.random((n, html_text.INPUTS)) for n in (3, 5)])
    weight = model.weights["forward"]
    slope = rng.standard_normal((5, 2, html_text.HIDDEN))
    loss = lambda: float((model._run(weight, x, mask)[0] * slope).sum())
    found = model._back(weight, x, mask, model._run(weight, x, mask)[1], slope)
    for place in [(3, 5), (100, 20), (html_text.INPUTS + 2, 40), (html_text.INPUTS + 7, 60)]:
        weight[place] += 1e-3
        up = loss()
        weight[place] -= 2e-3
        down = loss()
        weight[place] += 1e-3
        assert abs((up - down) / 2e-3 - found[place]) < 1e-2 * max(1, abs(found[place]))


def test_blocks_under_unknown_names_are_not_the_article():
    rng = np.random.default_rng(8)
    words = lambda n: " ".join("".join(chr(97 + k) for k in rng.integers(0, 26, rng.integers(2, 9))) for _ in range(n))
    labeller = html_text.BlockLabeller()
    labeller.fit(*html_text.training_set([f"<p>{words(int(n))}</p>" for n in rng.integers(3, 60, 40)]))
    for name in ("responses", "disqus", "topnav", "masthead", "gdpr", "trending", "x9-rail", "comments"):
        title, first, second = words(5), words(40), words(30)
        page = f"<body><header><p>{words(2)}</p></header><article><h1>{title}</h1><p>{first}</p><p>{second}</p></article><div class='{name}'><p>{words(20)}</p><p>{words(30)}</p></div></body>"
        found = html_text.blocks(page)
        kept = labeller.label([html_text.vectors(found)])[0]
        assert [t for (_, t), k in zip(found, kept) if k] == [title, first, second], name


def test_unclosed_markup_is_read_once():
    assert [t for _, t in html_text.blocks("<p>one<!-- two <p>three")] == ["one"]
    assert [t for _, t in html_text.blocks("<p>one</p><script>two <b>three</b>")] == ["one"]
    assert [t for _, t in html_text.blocks("<p>one</p>two < three <p four <!-- five")] == ["one", "two < three <p four"]
    assert len(html_text.blocks("<a b " * 200_000)) == 1


def test_overlaps_equal_comparing_with_every_span():
    rng = np.random.default_rng(9)
    spans = [("x", int(a), int(a + n)) for a, n in zip(rng.integers(0, 300, 40), rng.integers(1, 9, 40))]
    overlaps = overlap_test(spans)
    for start in range(310):
        for end in (start + 1, start + 5):
            assert overlaps(start, end) == any(a < end and start < b for _, a, b in spans)
    assert not overlap_test([])(0, 5)
