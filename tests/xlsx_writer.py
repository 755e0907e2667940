"""A minimal XLSX writer for tests: shared strings, inline strings and numbers."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _ref(row: int, col: int) -> str:
    letters = ""
    c = col + 1
    while c:
        c, rem = divmod(c - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row + 1}"


def write_xlsx(sheets: list[tuple[str, dict]], inline: bool = False) -> bytes:
    """``sheets``: ``[(name, {(row, col): value})]``; strings go to the shared table unless ``inline``."""
    shared: list[str] = []
    index: dict[str, int] = {}
    parts = {}
    for i, (_, grid) in enumerate(sheets):
        rows: dict[int, list] = {}
        for (r, c), v in sorted(grid.items()):
            rows.setdefault(r, []).append((c, v))
        xml_rows = []
        for r, cells in sorted(rows.items()):
            out = []
            for c, v in cells:
                ref = _ref(r, c)
                if isinstance(v, str):
                    if inline:
                        out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
                    else:
                        if v not in index:
                            index[v] = len(shared)
                            shared.append(v)
                        out.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
                else:
                    out.append(f'<c r="{ref}"><v>{repr(float(v))}</v></c>')
            xml_rows.append(f'<row r="{r + 1}">{"".join(out)}</row>')
        parts[f"xl/worksheets/sheet{i + 1}.xml"] = (
            f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{NS}"><sheetData>{"".join(xml_rows)}'
            "</sheetData></worksheet>"
        )
    sheet_list = "".join(
        f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets)
    )
    parts["xl/workbook.xml"] = (
        f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{NS}" xmlns:r="{RNS}"><sheets>{sheet_list}</sheets></workbook>'
    )
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{RNS}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(len(sheets))
    )
    rels += f'<Relationship Id="rIdS" Type="{RNS}/sharedStrings" Target="sharedStrings.xml"/>'
    parts["xl/_rels/workbook.xml.rels"] = f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{PKG}">{rels}</Relationships>'
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    parts["xl/sharedStrings.xml"] = f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{NS}">{sst}</sst>'
    parts["_rels/.rels"] = (
        f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{PKG}">'
        f'<Relationship Id="rId1" Type="{RNS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    )
    parts["[Content_Types].xml"] = '<?xml version="1.0" encoding="UTF-8"?><Types/>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text.encode("utf-8"))
    return buf.getvalue()
