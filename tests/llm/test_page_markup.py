"""Markup that must not cost a page its text."""

from quire.llm import page_text


def test_names_anchors_and_unclosed_controls():
    tree, words = page_text.block_tree(), ("word " * 30).strip()
    pages = {
        f"<article><div class='entry social-science'><p>{words}</p></div></article>": [words],
        f"<div><a name=top><h1>Title of the page</h1><p>{words}</p><p>{words}</p></div>": ["Title of the page", words, words],
        f"<article><div><button>Buy</div><p>{words}</p></article>": [words],
        f"<article><template><p>not shown</p></template><p>{words}</p></article>": [words],
    }
    for html, kept in pages.items():
        assert page_text.main_text(html, tree).split("\n") == kept
