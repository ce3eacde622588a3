"""Short escaped HTML descriptions of a clicked element, for report previews.

Parts, in order, skipping absent ones: ``Name: <name>``; an input's label;
the opening tag with its class (a link's absolute ``href``, an image's
absolute ``src``, an input's ``type``); the text; the closing tag.  The text
is a text area's content, an input's placeholder, an image's alt text, left
out for a select, and the inner text otherwise; an option is wrapped in a
select.  Without an element the preview is ``Pageview``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from goalpath.functions.links import origin, resolve_against_origin
from goalpath.functions.text import html_escape


def _attr(name: str, value: Column) -> Column:
    """`` name="value"`` when the value is present, else empty."""
    return F.when(value.isNotNull(), F.concat(F.lit(f' {name}="'), html_escape(value), F.lit('"'))).otherwise(F.lit(""))


def element_preview(element: Column, element_txt: Column, css_class: Column, href: Column,
                    img_src: Column, label: Column, name_attr: Column, input_type: Column,
                    url: Column) -> Column:
    """The preview as one expression; prefer :func:`with_element_preview` on DataFrames."""
    tag = F.lower(element)
    # only a link's href or an image's src is shown, so one resolution serves both
    link = resolve_against_origin(F.when(tag == "a", href).when(tag == "img", img_src), origin(url))
    return _preview_from_parts(element, tag, element_txt, css_class, link, label, name_attr, input_type)


def with_element_preview(df, name: str = "preview", element: str = "element", element_txt: str = "element_txt",
                         css_class: str = "css_class", href: str = "href", img_src: str = "img_src",
                         label: str = "label", name_attr: str = "name_attr", input_type: str | None = "input_type",
                         url: str = "url"):
    """Add the preview as column ``name``, computing the shared pieces once.

    The tag and the resolved link are materialised as intermediate columns, so
    the final expression refers to them instead of repeating them.
    """
    tag = F.lower(F.col(element))
    staged = df.withColumn("_pv_tag", tag).withColumn(
        "_pv_link",
        resolve_against_origin(
            F.when(F.col("_pv_tag") == "a", F.col(href)).when(F.col("_pv_tag") == "img", F.col(img_src)),
            origin(F.col(url)),
        ),
    )
    itype = F.col(input_type) if input_type else F.lit(None).cast("string")
    return staged.withColumn(name, _preview_from_parts(
        F.col(element), F.col("_pv_tag"), F.col(element_txt), F.col(css_class), F.col("_pv_link"),
        F.col(label), F.col(name_attr), itype,
    )).drop("_pv_tag", "_pv_link")


def _preview_from_parts(element: Column, tag: Column, element_txt: Column, css_class: Column, link: Column,
                        label: Column, name_attr: Column, input_type: Column) -> Column:
    txt = F.coalesce(html_escape(element_txt), F.lit(""))
    cls = _attr("class", css_class)
    safe_tag = html_escape(tag)
    body = (
        F.when(tag == "a", F.concat(F.lit("<a"), cls, _attr("href", link), F.lit(">"), txt, F.lit("</a>")))
        .when(tag == "img", F.concat(F.lit("<img"), cls, _attr("src", link), _attr("alt", element_txt), F.lit(">")))
        .when(tag == "input", F.concat(F.lit("<input"), cls, _attr("type", input_type),
                                       _attr("placeholder", element_txt), F.lit(">")))
        .when(tag == "select", F.concat(F.lit("<select"), cls, F.lit("></select>")))
        .when(tag == "option", F.concat(F.lit("<select><option"), cls, F.lit(">"), txt, F.lit("</option></select>")))
        .otherwise(F.concat(F.lit("<"), safe_tag, cls, F.lit(">"), txt, F.lit("</"), safe_tag, F.lit(">")))
    )
    prefix = F.concat(
        F.when(name_attr.isNotNull(), F.concat(F.lit("Name: "), html_escape(name_attr), F.lit(" "))).otherwise(F.lit("")),
        F.when((tag == "input") & label.isNotNull(), F.concat(html_escape(label), F.lit(" "))).otherwise(F.lit("")),
    )
    return F.when(element.isNull(), F.lit("Pageview")).otherwise(F.concat(prefix, body))
