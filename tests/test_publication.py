"""End-to-end tests on hand-written extracts. All people and places are fictional."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from wardloom import cli
from wardloom.plans.documents import Uris

RUN_DATE = date(2024, 6, 30)
URIS = Uris("urn:k", "urn:o")

EXTRACTS = {
    "patients": """\
ipp,nom_naissance,nom_usuel,prenoms,date_naissance,sexe,date_deces,date_fin_validite,
010,Brunol,Tørvik,"[""ilse "",""LOU-Éva""]",03/04/1981,Femme,,,
010, BRUNOL,TØRVIK,"[""Ilse"",""Lou-Éva""]",1981-04-03,2,,,
009,Brunolle,,"[""Ilse""]",1981-04-03,F,,2015-01-01,
020,van dorel,,"[""Noa""]",,,2022/11/30,2024-07-01,
030,  ,,pas de liste,31/02/1990,M,,30-06-2024,
040,Absente,,[],,F,,,
""",
    "identifiants_ipp": """\
ipp,statut,ipp_principal,date_modification
010,ACTIF,,2015-01-01
009,déprécié,010,2015-01-01
 020,actif,,
030,Actif,,
008,DEPRECIE,,2012-01-01
""",
    "adresses": """\
ipp,ligne_adresse,code_postal,ville,pays,type_adresse,date_debut,date_fin
010,2 Rue des Ormes,1000,LA BRÈVE-SUR-ON,orvanie,domicile,2020-01-01,
009,2 rue  des ormes,10000,Valmont,Orvanie,actuelle,2016-01-01,
009,"2 r. des Ormes, porte ""B""\",,valmont,,Ancienne,2010-01-01,2015-12-31
030,,,,,,,
""",
    "opposition_recherche": """\
ipp,opposition,date_recueil
010,non,2016-01-01
009,Opposé,2017-01-01
020,N,2016-01-01
020,?,2018-01-01
030,0,
099,O,2021-01-01
""",
}

EXPECTED_DOCUMENTS = [
    '{"resourceType":"Patient","id":"010","identifier":['
    '{"use":"official","system":"urn:k","value":"010"},'
    '{"use":"old","system":"urn:k","value":"009"}],"active":true,"name":['
    '{"use":"official","family":"BRUNOL","given":["Ilse","Lou-éva"]},'
    '{"use":"usual","family":"TØRVIK","given":["Ilse","Lou-éva"]}],'
    '"gender":"female","birthDate":"1981-04-03","address":['
    '{"use":"old","line":["2 r. des Ormes, porte \\"B\\""],"city":"Valmont",'
    '"period":{"start":"2010-01-01","end":"2015-12-31"}},'
    '{"use":"home","line":["2 Rue des Ormes"],"postalCode":"1000","city":"La Brève-sur-on",'
    '"country":"Orvanie","period":{"start":"2020-01-01"}}],'
    '"extension":[{"url":"urn:o","valueBoolean":true}]}',
    '{"resourceType":"Patient","id":"020","identifier":['
    '{"use":"official","system":"urn:k","value":"020"}],"active":true,'
    '"name":[{"use":"official","family":"VAN DOREL","given":["Noa"]}],'
    '"gender":"unknown","deceasedDateTime":"2022-11-30","address":[]}',
    '{"resourceType":"Patient","id":"030","identifier":['
    '{"use":"official","system":"urn:k","value":"030"}],"active":false,'
    '"name":[{"use":"official"}],"gender":"male",'
    '"address":[{"use":"home","line":[null],"period":{}}],'
    '"extension":[{"url":"urn:o","valueBoolean":false}]}',
]
EXPECTED_REJECTS = [
    "008,IPP deprecie sans IPP principal",
    "099,opposition sur IPP inconnu du referentiel",
]


def write_extracts(folder: Path, **overrides: str) -> str:
    folder.mkdir()
    for name, content in (EXTRACTS | overrides).items():
        (folder / f"{name}.csv").write_text(content, encoding="utf-8")
    return str(folder)


def read_output_lines(folder: str) -> list[str]:
    texts = (part.read_text(encoding="utf-8") for part in Path(folder).glob("part-*"))
    return sorted(
        line for text in texts for line in text.splitlines() if line != "ipp,motif"
    )


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "current_address" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "current_address",
            awkward_dir,
            str(tmp_path),
            "--run-date",
            "1800-01-01",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/current_address.parquet")
    assert (
        output_df.count() > 0
        and output_df.filter("date_debut IS NOT NULL").count() == 0
    )


def test_cli_rejects_unknown_option():
    with pytest.raises(SystemExit, match="no option limit"):
        cli.main(["run", "key_map", "in", "out", "--set", "limit=1"])
