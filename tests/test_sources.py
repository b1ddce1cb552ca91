"""Landed-file readers on small files built by the test (values are made up for the test)."""

from __future__ import annotations

import json
import os
import tempfile
import time
import zipfile

from gridspark.sources.files import read_delimited, read_landed

HEADER = "id_subsistema;nom_subsistema;din_instante;val_cargaenergiamwmed\n"


def test_every_format_and_encoding(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    # Latin-1 bytes for an accented name, no file extension (as the operator publishes).
    with open(os.path.join(folder, "Carga_Latin1"), "wb") as f:
        f.write((HEADER + "SE;SUDESTE/CENTRO-OESTE;2024-01-01;1234,5\nS;SUL;2024-01-02;99\n").encode("latin-1"))
    with open(os.path.join(folder, "carga_utf8.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "NE;NORDESTE – ÁREA;2024-01-03T05:00:00;7,25\nN;NORTE;not a date;\n")
    with open(os.path.join(folder, "lista.json"), "w", encoding="utf-8") as f:
        json.dump([{"id_subsistema": "N", "nom_subsistema": "NORTE", "din_instante": "2024-01-04",
                    "val_cargaenergiamwmed": "10.5"}], f)
    with open(os.path.join(folder, "envelope.json"), "w", encoding="utf-8") as f:
        json.dump({"data": [{"id_subsistema": "S", "nom_subsistema": "SUL", "din_instante": "2024-01-05",
                             "val_cargaenergiamwmed": "11"}]}, f)
    with open(os.path.join(folder, "carga.xml"), "w", encoding="utf-8") as f:
        f.write("<records><record><id_subsistema>SE</id_subsistema><nom_subsistema>SUDESTE</nom_subsistema>"
                "<din_instante>2024-01-06</din_instante><val_cargaenergiamwmed>12,5</val_cargaenergiamwmed>"
                "</record></records>")
    with zipfile.ZipFile(os.path.join(folder, "pacote.zip"), "w") as zf:
        zf.writestr("a.csv", "din_instante;val_cargaenergiamwmed;id_subsistema;nom_subsistema\n2024-01-07;13;SE;SUDESTE\n")
        zf.writestr("b.json", json.dumps([{"id_subsistema": "NE", "nom_subsistema": "NORDESTE",
                                           "din_instante": "2024-01-08", "val_cargaenergiamwmed": "14"}]))
        zf.writestr("leia.txt", "not data")
    rows = read_landed(spark, folder).collect()
    by = {(r.format, r.id_subsistema, r.nom_subsistema): r for r in rows}
    assert len(rows) == 9
    assert ("csv", "SE", "SUDESTE/CENTRO-OESTE") in by
    assert by[("csv", "SE", "SUDESTE/CENTRO-OESTE")].val_cargaenergiamwmed == 1234.5
    assert by[("csv", "NE", "NORDESTE – ÁREA")].val_cargaenergiamwmed == 7.25
    bad = by[("csv", "N", "NORTE")]
    assert bad.din_instante is None and bad.val_cargaenergiamwmed is None
    assert by[("json", "S", "SUL")].val_cargaenergiamwmed == 11.0
    assert by[("xml", "SE", "SUDESTE")].val_cargaenergiamwmed == 12.5
    assert by[("zip", "SE", "SUDESTE")].val_cargaenergiamwmed == 13.0
    assert {r.format for r in rows if r.format == "zip"} == {"zip"} and len([r for r in rows if r.format == "zip"]) == 2


def test_latin1_accents_survive(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    with open(os.path.join(folder, "carga"), "wb") as f:
        f.write((HEADER + "SE;SÃO PAULO;2024-01-01;1\n").encode("latin-1"))
    row = read_landed(spark, folder).first()
    assert row.nom_subsistema == "SÃO PAULO"


def test_columns_are_matched_by_name(spark):
    """Made-up files with columns reordered, missing and added, in folders whose names need escaping."""
    folder = tempfile.mkdtemp(prefix="landed files-")
    texts = {"a.csv": "x;y;z\n1; two ;3.5\n;\"a;b\";\n", "b.csv": "z;other;X\n4.25;?;7\n", "c.csv": "\ufeffy\nçé\n", "d.csv": "x;y;z\n9;9;9\n", "e.csv": "x;y;z\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="latin-1" if name == "d.csv" else "utf-8") as f:
            f.write(text + ("8;ÁÉ;8\n" if name == "d.csv" else ""))
    rows = read_delimited(spark, [folder], "x int, y string, z double").collect()
    assert sorted((tuple(r)[:3] for r in rows), key=repr) == sorted([
        (1, " two ", 3.5), (None, "a;b", None), (7, None, 4.25), (None, "çé", None), (9, "9", 9.0), (8, "ÁÉ", 8.0)], key=repr)


def test_long_archive_members_are_read_in_proportion_to_their_length(spark):
    """A made-up member of 10,000 lines takes seconds; looking up its header again for each line took minutes."""
    folder = tempfile.mkdtemp(prefix="landed-")
    with zipfile.ZipFile(os.path.join(folder, "longo.zip"), "w") as zf:
        zf.writestr("a.csv", HEADER + "".join(f"SE;SUDESTE;2024-01-07;{i},5\r\n" for i in range(10_000)))
    began = time.monotonic()
    values = sorted(r.val_cargaenergiamwmed for r in read_landed(spark, folder).collect())
    assert values == [i + 0.5 for i in range(10_000)]
    assert time.monotonic() - began < 45
