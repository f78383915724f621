"""Small input tables for tests. All names, IDs and malformed lines are synthetic."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasteloom.sources.tables import SCHEMAS

LARGE_USER_ID = 2**40 + 7

MEMBERS_HEADER = (
    b"msno,city,bd,gender,registered_via,registration_init_time,expiration_date"
)
SONGS_HEADER = b"song_id,song_length,genre_ids,artist_name,composer,lyricist,language"
PLAYS_HEADER = b"msno,song_id,source_system_tab,source_screen_name,source_type,target"


def write_tables(base_dir: str | Path, **rows_by_table: list[tuple]) -> str:
    """Append one Parquet part file to each named table under ``base_dir``."""
    for name, rows in rows_by_table.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table_dir = Path(base_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(base_dir)


def file_lines(deliveries: list[dict[str, list[bytes]]]) -> list[tuple]:
    """Build ``file_lines`` table rows from deliveries, each a mapping of file name to lines."""
    rows = [
        (delivery_id, file_name, line_no, content)
        for delivery_id, files in enumerate(deliveries, start=1)
        for file_name, lines in sorted(files.items())
        for line_no, content in enumerate(lines, start=1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, start=1)]


def write_files(
    base_dir: Path, deliveries: list[dict[str, list[bytes]]], line_end: bytes = b"\n"
) -> str:
    for delivery_id, files in enumerate(deliveries, start=1):
        (base_dir / f"day-{delivery_id}").mkdir(parents=True)
        for file_name, lines in files.items():
            (base_dir / f"day-{delivery_id}" / file_name).write_bytes(
                b"".join(line + line_end for line in lines)
            )
    return str(base_dir)


def edge_case_deliveries() -> list[dict[str, list[bytes]]]:
    # The malformed lines are intentional.
    first_delivery = {
        "ratings.dat": [
            b"1::1::5::100",
            b"1::1::5::100",
            b"77::-2::04::not a time",
            b"1::3::2::",
            b"1::2::6::1",
            b"+1::2::4::1",
            b" 1::2::4::1",
            b"9223372036854775808::2::4::1",
            b"1:::2::4::1",
            b"1::2::4",
            b"",
        ],
        "movies.dat": [
            b'7::"Caf\xe9": a story (1999)::Drama',
            b"8::::",
            b"9:::NA:: x ",
            b"x::y::z",
            b"1::a::b::c",
        ],
        "members.csv": [
            MEMBERS_HEADER,
            b"m0,9,-5,NA,7,20170231,00010101",
            b'"stranger","1",30,"",7,20100101,20200101',
            b"m2,1,2147483648,male,7,20100101,20200101",
            b"null,1,30,male,7,20100101,20200101",
            b'm3,"1,30,male,7,20100101,20200101',
            b"m3,1,30,male,7,20100101,20200101\xe9",
        ],
        "songs.csv": [
            SONGS_HEADER,
            's0,1000,1|2,"Ана, ""Б"" & co\\",,nan,5.0'.encode(),
            b's1,,1,Solo,"' + b'long ""name"", ' * 5000 + b'",x,N/A',
            b"unlisted,5,1,Solo,x,y,5.0",
            b's2,1,1,bad"quote,x,y,5.0',
            b's2,1,1,"bad"quote,x,y,5.0',
            b"s2,1.0,1,Solo,x,y,5.0",
        ],
        "song_extra_info.csv": [
            b"song_id,name,isrc",
            b"s3,New title,NAA011800001",
            b"later,x,NAA019900001",
            b"s4,,",
            b"",
        ],
        "train.csv": [
            PLAYS_HEADER,
            b'stranger,s0,shelf,"Shelf, more",,1',
            b'stranger,s0,shelf,"Shelf, more",,1',
            b'stranger,later,NaN, ,x,"0"',
            b"m0,s0,a,b,c,0",
            b"stranger,s1,a,b,c,0",
            b"m0,s0,a,b,c,01",
            b"m0,NA,a,b,c,1",
            b"m0,s0,a,b,c,1,extra",
        ],
        "countries.csv": [
            b"name,two,three,number,region",
            b'"Northland, Free",NA,NAX,1,R',
            b"NA,us,,,",
            b",XX,a,b,c",
        ],
        "export.csv": [
            b"age,code,ratio,size,NA",
            b"255,007,1e-3,-2147483648,x",
            b'256,"NA",1e999,2147483648,',
            b"-1,a,1.5x,+1,NULL",
            b"1,2,3",
            b'1,"2,3,4,5',
        ],
        "export_dtypes.csv": [
            b"index,dtypes",
            b"age,int64",
            b"age,uint8",
            b"ratio,float64",
            b"size,int32",
            b"code,a,b",
        ],
    }
    second_delivery = {
        "ratings.dat": [b"1::1::4::5", b"2::9::5::5"],
        "members.csv": [
            MEMBERS_HEADER,
            b"m1,1,17,female,7,20100101,20200101",
            b"stranger,2,31,,7,20100101,20200101",
        ],
        "songs.csv": [SONGS_HEADER, b"later,5,1,Solo,x,y,5.0", b"unlisted,6,,,,,"],
        "train.csv": [PLAYS_HEADER],
        "countries.csv": [b"header", b"Newland,NA,NAX,1,R"],
        "export.csv": [b"age", b"300", b""],
        "notes.txt": [b"not a source"],
    }
    return [first_delivery, second_delivery]


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)

    def choose(options):
        return options[rng.integers(len(options))]

    def make_vectors(count: int, dim: int) -> list[list[float]]:
        """Generate vectors that are exact in floating point. The first is zero and the next two are equal."""
        vectors = rng.integers(-64, 64, (count, dim)) / 256
        vectors[0], vectors[1] = 0, vectors[2]
        return vectors.tolist()

    user_ids = [1, 2, 3, 4, 5, -6, LARGE_USER_ID]
    ratings = [
        (
            choose(user_ids),
            choose(range(1, 19)),
            choose(range(1, 6)),
            choose([None, -1, 0, 86_399, 86_400, 10**9]),
        )
        for _ in range(70)
    ]
    ratings += (
        [(1, 1, 5, 5)] * 30
        + [(8, 2, 1, None)]
        + [(9, movie, 4, 7) for movie in range(1, 19)]
    )
    categories = ["A|B", "B|B", "a", "", None, "|A|", "C"]

    dates = [
        "20100101",
        "20200229",
        "20111230",
        "00010101",
        "20170231",
        "2015-08-18",
        "00000101",
        " 2010010",
        None,
    ]
    ages = [
        None,
        -5,
        0,
        4,
        5,
        12,
        13,
        18,
        19,
        30,
        31,
        45,
        46,
        60,
        61,
        80,
        81,
        100,
        101,
        270,
    ]
    members = [
        (
            f"m{n}",
            choose(["1", "2", ""]),
            age,
            choose(["male", "", None]),
            "7",
            choose(dates[:4]),
            choose(dates[:4]),
        )
        for n, age in enumerate(ages)
    ]
    members += [
        (f"late{n}", "1", 20, None, "7", date, dates[0])
        for n, date in enumerate(dates[4:])
    ]
    members += [
        ("nowhere", None, 20, None, "7", dates[1], dates[0]),
        ("nohow", "1", 20, None, None, dates[0], dates[1]),
    ]
    members += [("forever", "1", 20, None, "7", dates[0], None)]
    members += [
        (name, "1", 20, "female", "7", dates[0], dates[1])
        for name in ("M0", "m0 ", "～", "\U0001f3b5")
    ]

    artists = [
        "Solo",
        "solo",
        "Sandu",
        "A & B and C",
        "A/B;C\\D|E",
        "AND",
        "",
        "FILL_NAN",
        "é",
        "é",
        "x",
        "y",
        "z",
    ]
    songs = [
        (
            f"s{n}",
            choose([1000, 1000, 2000, -1, 2**31 - 1]),
            choose(["1|2", "", None]),
            artist,
            choose(artists),
            None,
            choose(["5.0", None]),
        )
        for n, artist in enumerate([*artists, None, "unembedded"])
    ] + [("endless", None, None, "Solo", None, None, None)]
    isrc_codes = [
        "USA011700001",
        "NAA011800001",
        "ZZA010000001",
        "usa011700001",
        "US-A01-17-00001",
        "U",
        "USA011",
        "USA01٣٣",
        None,
    ]
    song_extra = [
        (f"s{n}", choose(["Title", None]), isrc) for n, isrc in enumerate(isrc_codes)
    ]

    member_ids = [member[0] for member in members] + ["stranger"]
    song_ids = [song[0] for song in songs] + ["unlisted"]
    sources = [["shelf", "Shelf", "", None, "FILL_NAN", "null"]] * 3
    plays = [
        (
            3 * row_id - 50,
            "m1" if row_id % 4 else choose(member_ids),
            choose(song_ids),
            *map(choose, sources),
            choose([0, 1]),
        )
        for row_id in rng.permutation(1600).tolist()
    ]
    plays += [
        (10**9 + n, member_id, "s3", None, None, None, 1)
        for n, member_id in enumerate(member_ids)
    ]
    plays += [
        (10**12, "never again", "s1", None, None, "rare", 0),
        (2**62, "lost", "unlisted", None, None, None, 1),
    ]

    trees = [
        [("source_type", None, "shelf")],
        [
            ("song_length", 1000.0, None),
            ("gender", None, "FILL_NAN"),
            ("song_length", 1999.5, None),
        ],
        [
            ("artist_name", None, "A/B;C\\D|E"),
            ("isrc_year", 1999.0, None),
            ("msno", None, "m1"),
            ("city", None, ""),
        ],
    ]
    return {
        "ratings": ratings,
        "movies": [
            (n, choose([f'"Film" {n} ', None]), categories[n % 7]) for n in range(2, 21)
        ],
        "plays": plays,
        "members": members,
        "songs": songs,
        "song_extra": [*song_extra, *song_extra[:3], ("unlisted", "x", isrc_codes[0])],
        "countries": [
            ("US", "Usland", None, None, None),
            ("NA", "Northland, Free", "NAX", "1", "R"),
        ],
        "file_lines": file_lines(edge_case_deliveries()),
        "user_factors": [
            (n, vec, choose([None, 0.25, -0.5]))
            for n, vec in zip([2, 1, 3, 8, 9, LARGE_USER_ID, 99], make_vectors(7, 64))
        ],
        "movie_factors": [
            (n, vec, choose([None, 0.0, 0.125]))
            for n, vec in zip([*range(1, 17), 99], make_vectors(17, 64))
        ],
        "token_vectors": [
            *[
                (song, "song", vec)
                for song, vec in zip([*song_ids[:13], "Solo"], make_vectors(14, 100))
            ],
            *[
                (artist, "artist", vec)
                for artist, vec in zip([*artists, "unplayed"], make_vectors(14, 30))
            ],
        ],
        "ranker_trees": [
            (
                n,
                splits,
                (rng.integers(-99, 99, 2 ** len(splits)) / 64).tolist(),
                rng.integers(1, 50, 2 ** len(splits)).tolist(),
            )
            for n, splits in enumerate(trees)
        ],
    }


def make_clustered_ratings(num_users: int = 200, num_movies: int = 100) -> list[tuple]:
    """Generate ratings with four preference clusters.

    Each user gives high ratings to about 60% of the movies in their cluster and low ratings to about 10% of the rest.
    """
    rng = np.random.default_rng(11)
    return [
        (
            LARGE_USER_ID + 1 + user,
            movie,
            int(rng.integers(1, 3)) + 3 * (user % 4 == movie % 4),
            int(rng.integers(10**6)),
        )
        for user in range(num_users)
        for movie in range(num_movies)
        if rng.random() < (0.6 if user % 4 == movie % 4 else 0.1)
    ]
