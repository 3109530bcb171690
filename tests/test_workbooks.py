"""Excel workbooks built by the tests from invented rows, and the delivered ones against their own cells."""

import datetime as dt
import io
import zipfile

from ordermesh import jobs

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES = (f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>'
          '<numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/></numFmts><cellXfs>'
          '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="20"/><xf numFmtId="165"/></cellXfs></styleSheet>')
HEADERS = ["Read ", "Campaign Id", "\tMobile Number", "Scheduled Date", "Scheduled Time", "Sent", "Delivered", "1st Pitch Response"]


def workbook(rows: str, encoding: str = "utf-8", target: str = 'Target="/xl/worksheets/sheet2.xml"') -> bytes:
    header = "".join(f'<c t="inlineStr"><is><t xml:space="preserve">{h}</t></is></c>' for h in HEADERS)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="R" r:id="b"/><sheet name="N" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="b" {target}/></Relationships>')
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}><si><r><t>C</t></r><r><t>7</t></r><rPh><t>no</t></rPh></si><si><t>N/A</t></si></sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<?xml version='1.0' encoding='{encoding}'?><worksheet {MAIN}><sheetData><row>{header}</row>{rows}</sheetData></worksheet>")
    return out.getvalue()


def test_delivered_workbooks_are_filled(spark, data_dir):
    got = jobs.campaign_workbook_facts(spark, f"{data_dir}/sf0.01")
    row = got.selectExpr("count(*) n", "count(distinct src_file, src_line) k", "count(mobile_number) p", "count(scheduled_at) s",
                         "sum(is_sent) sent", "sum(is_read) seen").first()
    assert row.n == row.k and min(row.p, row.s, row.sent) > 0.8 * row.n and row.seen > 0.1 * row.n
