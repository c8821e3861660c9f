"""Extract the title, links and visible text from an HTTP response."""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass, field

from tillhouse.llm.warc import Message

# Payloads that decompress to more than this are treated as decompression bombs.
MAX_INFLATED_BYTES = 2**27

# HTML elements that start and end a line of text.
_BLOCKS = frozenset(
    "address article aside blockquote br caption dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th tr ul".split()
)
# Every alternative can match at end of input, so unclosed markup is scanned once rather than again from each "<".
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|title|template)(?=[\s/>])[^>]*>?(?P<content>.*?)(?:</(?P=raw)\s*>|\Z)"
    r"""|(?P<closing>/?)(?P<name>[a-z!?][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.IGNORECASE | re.DOTALL,
)
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# Truncates numeric character references: Python rejects integers with thousands of digits, and eight digits
# already exceed the maximum code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,12})(?:;[^\n]*)?\r?\n")


@dataclass(frozen=True)
class ParsedPage:
    """The text, title and links extracted from a response payload."""

    text: str
    title: str | None = None
    links: list[str] = field(default_factory=list)


def read_page(response: Message) -> ParsedPage | None:
    """Parse an HTML or plain-text response, or return None for other media types. The default type is HTML.

    Raises ``ValueError`` if the payload cannot be decompressed.
    """
    content_type = response.get("Content-Type", "text/html")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    is_chunked = "chunked" in response.get("Transfer-Encoding", "").lower()
    payload = _decompress_body(
        _decode_chunked_body(response.body) if is_chunked else response.body,
        response.get("Content-Encoding"),
    )
    source = _decode_payload(payload, content_type)
    return ParsedPage(source) if media_type == "text/plain" else parse_html(source)


def parse_html(source: str) -> ParsedPage:
    """Extract the title, links and visible text (one line per block), skipping scripts, styles and comments."""
    lines, title, links, position = [[]], None, [], 0
    for markup in _MARKUP.finditer(source):
        lines[-1].append(source[position : markup.start()])
        position = markup.end()
        tag = (markup["name"] or markup["raw"] or "").lower()
        if tag in _BLOCKS:
            lines.append([])
        elif (
            tag == "a"
            and not markup["closing"]
            and (href := _HREF.search(markup["attributes"]))
        ):
            links.append(href[href.lastindex].strip().replace("&amp;", "&"))
        elif tag == "title" and markup["raw"] and title is None:
            title = _normalize_text(markup["content"])
    lines[-1].append(source[position:])
    return ParsedPage(
        "\n".join(
            filter(None, map(_normalize_text, filter(None, map("".join, lines))))
        ),
        title,
        links,
    )


def _normalize_text(text: str) -> str:
    if "&#" in text:
        text = _LONG_REFERENCE.sub(r"&#\1", text)
    return " ".join(html.unescape(text).split())


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding.

    Some crawlers decode the body but keep the header; such a body is returned unchanged.
    """
    chunks, position = [], 0
    while chunk_header := _CHUNK_SIZE.match(body, position):
        position = chunk_header.end() + int(chunk_header[1], 16)
        chunks.append(body[chunk_header.end() : position])
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: str | None) -> bytes:
    if not body or (encoding or "identity").lower() == "identity":
        return body
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            payload = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return payload
    raise ValueError(f"the {encoding} payload cannot be inflated")


def _decode_payload(payload: bytes, content_type: str) -> str:
    """Decode using the header's charset, falling back to one declared in the first kilobyte, then to UTF-8."""
    for declaration in (content_type, payload[:1024].decode("latin-1")):
        if charset := _CHARSET.search(declaration):
            try:
                return (
                    payload.decode(charset[1], "replace").encode().decode("utf-8-sig")
                )
            except (LookupError, UnicodeError):
                continue
    return payload.decode("utf-8-sig", "replace")
