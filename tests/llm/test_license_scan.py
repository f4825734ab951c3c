from cellarml.llm.license_scan import scan_licenses
from cellarml.llm.license_texts import NOTICES


def test_notices_are_found_where_they_stand(spark, texts):
    gpl = NOTICES["GPL-3.0"][1]
    reworded = gpl.replace("redistribute it and/or modify it", "share and modify it").replace("any later version", "later ones")
    docs = [
        "é Intro.\nReleased under the MIT License. More.", f"{reworded}\n\nLicensed under CC BY-NC 4.0", "Free software, no license.", None, "",
        "word " * 100_000 + NOTICES["Apache-2.0"][1], "the GNU General Public License, version", "Released under the MIT License. " * 3,
    ]
    got = {r.doc_id: r.license_matches for r in scan_licenses(texts(docs)).collect()}
    assert [[m.license for m in got[i]] for i in range(8)] == [["MIT"], ["GPL-3.0", "CC-BY-NC-4.0"], [], [], [], ["Apache-2.0"], [], ["MIT"] * 3]
    assert docs[0][got[0][0].start : got[0][0].end] == "Released under the MIT License" and got[0][0].coverage == 1
    first = got[1][0]
    assert 0.8 <= first.coverage < 1 and docs[1][first.start : first.end].startswith("This program")
    assert scan_licenses(texts(["a"]).limit(0)).count() == 0


def test_each_notice_is_told_from_similar_ones(spark, texts):
    known = [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    got = {r.doc_id: r.license_matches for r in scan_licenses(texts([f"Some program.\n{notice}\nMore." for _, notice in known])).collect()}
    assert [[m.license for m in got[i]] for i in range(len(known))] == [[name] for name, _ in known]
