from reviewlens.llm.style_tree import main_text

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var t="</p>";</script></head>
<body><nav><ul><li><a href="/x">menu</a></ul></nav><div class="ad">buy</div><!-- <p>hidden</p> -->
<article><h1>Title &amp; more</h1><p><b>bo</b>ld
 text<br>next<p>last &eacute;t&eacute;<div class="comments"><p>reader</p></div></article><footer>&copy; us</footer>"""


def texts(spark, pages):
    found = main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string, host string")).collect()
    return {r["page_id"]: r["text"] for r in found}


def test_markup_names_what_is_not_content(spark):
    found = texts(spark, [(1, "http://a.example.com/1", PAGE, ""), (2, None, None, ""), (3, "x", "", ""),
                          (4, "http://a.example.com/2", "plain <b>text", None)])
    assert found == {1: "Title & more bold text next last été", 2: "", 3: "", 4: "plain text"}


def test_what_all_pages_of_a_site_share_is_template(spark):
    # made-up pages without telling markup
    pages = [(i, f"https://s.example.com/{i}", f"<body><div class=top>Welcome</div><div class=x><p>story {i * i}</p>"
              "<p>shared licence</p></div></body>", "h") for i in range(12)]
    found = texts(spark, [*pages, (99, "https://other.example.com/", pages[0][2], "h")])
    assert found[3] == "story 9 shared licence"
    assert found[99] == "Welcome story 0 shared licence"


def test_copies_of_a_page_are_no_template(spark):
    # made-up pages without telling markup
    page = "<body><div class=x><p>{}</p></div></body>"
    copies = [(i, f"https://copies.example.com/{i}", page.format("one story"), "h") for i in range(6)]
    mixed = [(10 + i, f"https://mixed.example.com/{i}", page.format(f"story {max(i, 30)}"), "h") for i in range(36)]
    found = texts(spark, copies + mixed)
    assert found == {**{i: "one story" for i in range(6)}, **{10 + i: f"story {max(i, 30)}" for i in range(36)}}


def test_empty_table(spark):
    assert texts(spark, []) == {}
