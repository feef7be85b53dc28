"""A minimal CSV export of three synthetic patients."""

from pathlib import Path

from tests.helpers import make_legacy_line

# Ann is elderly, has asthma and lives in Alder. Bob is healthy and lives in New Birch. Cy is out of state.
ANN, BOB, CY = (f"0000000{letter}-0000-0000-0000-000000000000" for letter in "abc")

MODERN_PATIENTS = f"""Id,BIRTHDATE,GENDER,RACE,ETHNICITY,CITY,STATE,ZIP,LAT,LON
{ANN},1945-01-01,F,white,,ALDER,MA,01001,42.1,-71.1
{BOB},1990-01-01,M,white,,new birch,MA,01002,42.2,-71.2
{CY},1990-01-01,M,white,,Alder,NH,03003,43.3,-71.3
"""
LEGACY_PATIENTS = f"""ID,BIRTHDATE,,,,,,,,,,,RACE,ETHNICITY,GENDER,BIRTHPLACE,ADDRESS
{make_legacy_line(ANN, "1 Way Alder MA 01001 US", "1945-01-01")}
{make_legacy_line(BOB, "2 Way New Birch MA 01002 US", "1990-01-01")}
{make_legacy_line(CY, "moved away", "1990-01-01")}
{CY},"cut off
"""
RECORDS = {
    "conditions.csv": f"START,PATIENT,DESCRIPTION\n2001-01-01,{ANN},Asthma\n",
    "encounters.csv": f"DATE,PATIENT,DESCRIPTION,REASONDESCRIPTION\n2025-06-30,{ANN},Emergency room,Asthma\n",
    "medications.csv": f"START,PATIENT,DESCRIPTION\n2020-01-01,{ANN},Oxygen\n",
}


def write_files(directory: Path, contents_by_path: dict[str, str]) -> str:
    """Write each file to its relative path under the directory, and return the directory."""
    for relative_path, content in contents_by_path.items():
        (directory / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (directory / relative_path).write_bytes(content.encode())
    return str(directory)


def write_export(directory: Path, legacy: bool = False) -> str:
    """Write the four CSV extracts as one nested shard, and return the directory."""
    patients_csv = LEGACY_PATIENTS if legacy else MODERN_PATIENTS
    write_files(
        directory / "export_1/batch_1/csv", RECORDS | {"patients.csv": patients_csv}
    )
    return str(directory)
