"""Generate small test tables in which nearly every row is an edge case.

All values are synthetic, including the malformed JSON and corrupted text. They are sampled from small pools so
that nulls, duplicates, name collisions, ties and dangling references often occur together.
"""

import json
import random
from pathlib import Path

from songshelf.site import ROLE_FIELDS, TERM_FIELDS
from songshelf.sources.schemas import ITEM_ATTRIBUTES
from tests.helpers import at, write_parquet

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
BLANKS = [None, "", " ", f"\t{NBSP}"]
KEYS = [f"item-00{box}-00{number}" for box in "12a" for number in range(8)] + [
    None,
    "",
    "ab",
    " item-001-001",
    "x\n",
]
NAMES = [
    "Ada Fenn",
    " Ada Fenn",
    "ada fenn",
    "Fenn, Ada",
    "Ada Fen",
    "Adé Fenn",
    f"Ade{ACUTE} Fenn",
    "Bo Hale\n",
]
NAMES += [
    "Bo Hale",
    "Bo Halle",
    "𝄞 Roe",
    "X Roe",
    "Cy",
    "C",
    "...",
    "",
    "Di Ames",
    "Di Amse",
    "Eli Voss",
    "NA",
]
TERM_NAMES = [
    "Love",
    " Love",
    "love",
    f"Love{EM_SPACE}",
    "Ships",
    "Sea",
    "piano",
    "",
    "Rain",
    'A "b", c\\',
    "Hope",
]
ROLES = [
    "composer",
    "lyricist",
    "arranger",
    "Composer",
    "",
    "composer & lyricist",
    "a&b",
    "arranger and editor",
]
NOTES = [
    "piano. voice..",
    " Concertina and band ",
    "Ballad on x",
    "Plate identifier:  7 ",
    "ads on back cover",
    "",
]
NOTES += [
    "Orvane Library, Song Sheet Collection, Box 1",
    ". .",
    f"violin,{NBSP}chords of GUITAR",
    "Ad on",
    "𝄞 éa",
]
DATES = [
    "1925",
    " 1897 ",
    "+1900",
    "-5",
    "1897.0",
    "c1924-1928",
    "19251925",
    "99999999999",
    "1e3",
    "[n.d.]",
    "١٩٠٠",
]
WORDS = "the a river sings of old love by night under moon and stars".split()
BAD_BODIES = [
    None,
    "",
    f" {NBSP}",
    "<html>",
    '{"data": [{"type"',
    "[1]",
    "null",
    '"text"',
    '{"data": []} <br>',
]
BAD_BODIES += [
    '{"data": null}',
    '{"data": 5}',
    '{"data": "[]"}',
    '{"errors": []}',
    '{"errors": 1}',
]
BAD_BODIES += ['{"id": "i1"}', "{}"]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    factory = _RecordFactory(seed)
    for name, records in factory.tables().items():
        factory.random.shuffle(records)
        write_parquet(output_dir / f"{name}.parquet", name, *records)
    return str(output_dir)


class _RecordFactory:
    SIZES = {"i": 60, "c": 90, "m": 90, "f": 70, "p": 24, "t": 60}

    def __init__(self, seed: int):
        self.seed, self.random = seed, random.Random(seed)
        self.any = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        log = [self.log_entry(seq) for seq in range(400)]
        orphaned_entries = [
            {
                **entry,
                "seq": seq,
                "new_id": f"d{seq // 2}",
                "file_identifier": "gone",
                "name": f"{entry['name']}?",
            }
            for seq, entry in enumerate(log[:60], start=len(log))
        ]
        documents = [self.document(doc_id) for doc_id in range(260)]
        return {
            "raw_sheet": [self.raw_row(row_id) for row_id in range(120)],
            "load_sheet": [self.load_row(row_id) for row_id in range(50)],
            "staged_assets": [
                self.asset(path)
                for path in ("/d/a.jpg", "/d/b.jpg", "a.jpg", "/abs.jpg", "/d/x.pdf")
            ],
            "load_log": log + orphaned_entries + self.random.sample(log, 60),
            "work_lists": [self.list_line(row_id) for row_id in range(450)],
            "api_documents": documents + self.random.sample(documents, 40),
            "site_items": [self.item(index) for index in range(self.SIZES["i"])],
            "site_credits": [self.credit(index) for index in range(self.SIZES["c"])],
            "site_images": [self.image(index) for index in range(self.SIZES["m"])],
            "site_files": [self.file(index) for index in range(self.SIZES["f"])],
            "site_people": [
                self.node(f"p{index}", self.any(NAMES[:14]))
                for index in range(self.SIZES["p"])
            ],
            "site_terms": [self.term(index) for index in range(self.SIZES["t"])],
            **self.exchanges(),
            "run_logs": _RecordFactory(self.seed + 1).run_logs(),
        }

    def link(self, prefix: str) -> str | None:
        if self.random.random() < 0.2:
            return self.any([None, "missing", "nowhere", "", f" {prefix}1"])
        return f"{prefix}{self.random.randrange(self.SIZES[prefix])}"

    def some(self, make_item, max_items: int = 4) -> list | None:
        return (
            None
            if self.random.random() < 0.1
            else [make_item() for _ in range(self.random.randint(0, max_items))]
        )

    def some_keys(self, values: dict) -> dict:
        return {
            key: value for key, value in values.items() if self.random.random() < 0.85
        }

    def cell(self, pool: list[str], max_items: int = 3) -> str | None:
        values = self.some(lambda: self.any(pool), max_items)
        return "|".join(values) if values else self.any(BLANKS)

    def time(self):
        return at(self.any([0, 5, 9.5, 10, 10.01, 15, 20, 60, 1439.99, 1440, 3000]))

    def child_links(self, prefix: str) -> list | None:
        def make_link():
            link = {
                "id": self.link(prefix),
                "target_revision_id": self.any([1, 1, 2, None]),
            }
            return None if self.random.random() < 0.05 else link

        return self.some(make_link, 5)

    def raw_row(self, row_id: int) -> dict:
        templates = [
            "{0} ({1})",
            "{0}",
            "{0} ({1}",
            "){0} ({1})",
            "({1}) {0} ({1})",
            "({1})",
            "{0} (",
        ]
        author_credits = [
            self.any(templates).format(self.any(NAMES), self.any(ROLES))
            for _ in range(3)
        ]
        alt_titles = [
            "Down [first line]",
            " On [first line of chorus] ",
            "Other",
            "",
            "[first line][first line] x",
        ]
        return {
            "row_id": row_id,
            "received_at": self.time(),
            "file_identifier": self.any(KEYS),
            "dc_title": self.any([*BLANKS, 'A "song",\r\nor two\\', "NA", "007", "\r"]),
            "field_item_author": self.cell(author_credits, 5),
            "dc_description": self.cell(NOTES, 5),
            "field_dedicatee": self.cell(NAMES),
            "dc_title_alternative": self.cell(alt_titles),
            "field_publish_date_text": self.any(DATES + BLANKS),
            "field_publisher": self.cell(TERM_NAMES),
            "field_subjects": self.cell(TERM_NAMES),
        }

    def load_row(self, row_id: int) -> dict:
        directories = [None, "", "/d", "/d/", "d//"]
        return {
            **{name: self.any([*BLANKS, 'Song "é"\n\\']) for name in ITEM_ATTRIBUTES},
            **{role: self.cell(NAMES, 2) for role in ROLE_FIELDS},
            **{field: self.cell(TERM_NAMES) for field in TERM_FIELDS},
            "row_id": row_id,
            "received_at": self.time(),
            "file_identifier": self.any(KEYS),
            "field_box": self.any(["1", " 01", "002", "1234", *BLANKS]),
            "field_item_id": self.any(["1", "002 ", "3", *BLANKS]),
            "field_publish_date_year": self.any([*DATES, "1897.5", "NaN", *BLANKS]),
            "image": self.cell(["a.jpg", "b.jpg", " a.jpg", "/abs.jpg", "", " "]),
            "image_directory": self.any(directories),
            "copyright": self.any(["noCopyright", "noCopyright", "nocopyright", None]),
            "pdf": self.any(["x.pdf", "a.jpg", *BLANKS]),
            "pdf_directory": self.any(directories),
        }

    def asset(self, path: str) -> dict:
        content = self.any(
            [b"", b"\xff\xd8", b"\xff\xd8\xff\x00", b"%PDF-1", b"\xff\xd8\xfe"]
        )
        return {"asset_path": path, "modified_at": self.time(), "content": content}

    def log_entry(self, seq: int) -> dict:
        kinds = [
            "term",
            "person",
            "pdf",
            "item",
            "item_patch",
            "replacement",
            *["credit", "scan", "image"] * 2,
        ]
        relationships = {
            name: {"data": self.any([[], [{}], [{}, {}], {}, None])}
            for name in ("field_people", "field_images")
        }
        file_attributes = {"filename": "n", "uri": {"url": "/n"}, "filesize": 2**33}
        responses = [
            {"data": {"relationships": relationships}},
            {"data": {"relationships": relationships, "attributes": file_attributes}},
            {
                "errors": self.some(
                    lambda: self.any(
                        [{"detail": "a|b"}, {"detail": None}, {}, None, "x"]
                    )
                )
            },
        ]
        return {
            "seq": seq,
            "logged_at": self.time(),
            "kind": self.any(kinds),
            "file_identifier": self.any(KEYS),
            "taxonomy": self.any(["subjects", "publishers", None]),
            "name": self.any([*TERM_NAMES, *NAMES[8:], None]),
            "person_id": self.link("p"),
            "role_id": self.any(["t0", "t1", "t2", None]),
            "filename": self.any(["/d/a.jpg", "/d/x.pdf", "a.jpg", "b.jpg", None]),
            "file_id": self.any([None, f"n{self.random.randrange(40)}"]),
            "new_id": self.any(
                [None, "UPLOAD FAILED", *[f"n{self.random.randrange(40)}"] * 3]
            ),
            "nid": self.any([None, seq]),
            "revision_id": self.any([None, seq]),
            "http_status": self.any([200, 201, 500, None]),
            "reply": self.any([self.any(BAD_BODIES), *map(json.dumps, responses)]),
        }

    def run_logs(self) -> list[dict]:
        def make_entry(entry_id: int) -> dict:
            position = {
                "entry_id": entry_id,
                "run_id": self.any([-1, 2, 10]),
                "line": self.random.randrange(1, 40),
            }
            target_id = self.any(
                [
                    self.link("p"),
                    f"n{self.random.randrange(40)}",
                    f"d{self.random.randrange(200, 230)}",
                ]
            )
            delete_fields = {
                "kind": "delete",
                "new_id": None,
                "http_status": self.any([204, 404, 200, 500, None]),
            }
            return {
                **self.log_entry(entry_id),
                **position,
                "target_id": target_id,
                **self.any([delete_fields, {}, {}]),
            }

        entries = [make_entry(entry_id) for entry_id in range(240)]
        return entries + self.random.sample(entries, 30)

    def list_line(self, row_id: int) -> dict:
        kind = self.any(
            "subject_search url_search file_search asset_search add_subjects replace_image audit_replacement"
            " delete_file delete_images".split()
        )
        image_ids = [f"m{index}" for index in range(0, self.SIZES["m"], 2)] + [
            "missing",
            "",
            "m",
        ]
        return {
            "row_id": row_id,
            "requested_at": self.time(),
            "kind": kind,
            "subjects": self.cell(TERM_NAMES, 1 if kind == "subject_search" else 4),
            "link": self.any(
                [
                    "x/001/001",
                    "001/002//",
                    "/001",
                    "001",
                    "x/001/001?q",
                    "x/1/1",
                    "///",
                    None,
                ]
            ),
            "item_id": self.link("i"),
            "paragraph_id": (
                self.cell(image_ids, 40) if kind == "delete_images" else self.link("m")
            ),
            "file_id": self.link("f"),
            "filename": self.any(["a.jpg", " a.jpg", "b.jpg", "B.jpg", *BLANKS]),
            "file_identifier": self.any(KEYS),
            "filesize": self.any([None, 5]),
        }

    def resource(self) -> dict | int | None:
        def make_identifier():
            meta = self.any([{}, {"meta": None}, {"meta": {"target_revision_id": 7}}])
            return {
                "type": self.any(["taxonomy_term--subjects"] * 5 + [None]),
                "id": self.link("t"),
                **meta,
            }

        attributes = {
            "title": self.any([None, "A", 'é\n"𝄞']),
            "name": self.any([None, " B"]),
            "filename": "c.jpg",
            "nid": self.any([1, None]),
            "changed": self.any(
                [None, 1, 2, 3, 65_535, 65_536, 10**6, 10**6 + 1, 2**40]
            ),
            "field_publish_date_year": self.any([None, 1900, 1901]),
            "field_restricted": self.any([True, False, None]),
            "parent_id": self.any(["12", "12.0", None]),
            "internal id": self.any([5, "5", [], {"a": 1}, -0.5, True, None]),
        }
        relationships = {
            name: {
                "data": self.any([None, make_identifier(), self.some(make_identifier)])
            }
            for name in (
                "field_subjects",
                "field_publisher",
                "field_people",
                "node_type",
            )
        }
        types = ["node--collection_item"] * 5 + [
            "node--collection_names",
            "paragraph--collection_name",
            None,
        ]
        types += [
            "paragraph--collection_item_image",
            "taxonomy_term--c",
            "taxonomy_term--tags",
            "file--file",
        ]
        members = {
            "links": {"self": {"href": "https://catalog.example/x"}},
            "attributes": self.some_keys(attributes),
            "relationships": self.some_keys({**relationships, "uid": {"links": {}}}),
        }
        resource_id = self.any(
            [None, "new1", "new2", *(f"i{index}" for index in range(12))]
        )
        return self.any(
            [{"type": self.any(types), "id": resource_id, **self.some_keys(members)}]
            * 15
            + [None, 7]
        )

    def document(self, doc_id: int) -> dict:
        def make_url() -> str:
            return self.any(
                [
                    f"start{self.random.randrange(25)}",
                    f"page[offset]={self.random.randrange(12)}",
                ]
            )

        pagination_links = self.any(
            [{}, {"next": None}, *[{"next": {"href": make_url()}}] * 8]
        )
        page = {"data": self.some(self.resource) or [], "links": pagination_links}
        payload = self.any(
            [
                *[page] * 3,
                {"data": self.resource(), "included": self.some(self.resource)},
                {
                    "data": [self.resource()],
                    "included": self.some(self.resource),
                    "errors": [{"detail": "partly"}],
                },
                self.resource(),
            ]
        )
        text = json.dumps(
            payload, indent=self.any([None, 1]), ensure_ascii=self.any([True, False])
        )
        escaped = text.replace("node--", "\\u%04xode--" % ord("n")).replace(
            '"included', '"\\u%04xncluded' % ord("i")
        )
        body = self.any([text] * 5 + [escaped, self.any(BAD_BODIES)])
        return {
            "doc_id": doc_id,
            "fetched_at": self.time(),
            "url": make_url(),
            "http_status": 200,
            "body": body,
        }

    def exchanges(self) -> dict[str, list[dict]]:
        requests = [self.request(request_id) for request_id in range(300)]
        responses = [self.reply(seq, self.any(requests)) for seq in range(700)]
        retry_responses = [
            {
                "seq": seq,
                "logged_at": at(0),
                "request_id": seq % 30,
                "http_status": 201,
                "reply": json.dumps(payload),
            }
            for seq, payload in enumerate(
                ({"data": {"id": f"t{index}"}} for index in range(90, 0, -1)), start=700
            )
        ]
        return {
            "change_set": requests,
            "replies": responses + self.random.sample(responses, 50) + retry_responses,
        }

    def request(self, request_id: int) -> dict:
        types = {
            "i": "node--collection_item",
            "c": "paragraph--collection_name",
            "t": "taxonomy_term--subjects",
        }
        types |= {
            "m": "paragraph--collection_item_image",
            "f": "file--file",
            "p": "user--user",
        }
        prefix = self.any(list(types))
        target_id = self.any([None, "new", *(f"{prefix}{index}" for index in range(6))])
        return {
            "request_id": request_id,
            "phase": 1 + request_id % 3,
            "kind": self.any(
                [
                    "item",
                    "credit",
                    "scan",
                    "image",
                    "file_delete",
                    *["child_patch", "item_edit"] * 3,
                ]
            ),
            "method": self.any(["POST", "PATCH", "PATCH", "DELETE"]),
            "path": "anywhere",
            "resource_type": types[prefix],
            "target_id": target_id,
            "body": self.record_text(target_id),
            "file_identifier": self.any(KEYS[-8:]),
        }

    def record_text(self, record_id: str | None) -> str | None:
        def make_relationship():
            identifiers = self.some(
                lambda: self.any(
                    [{}, *({"id": key} for key in ("t1", "t2", "missing", None))]
                ),
                3,
            )
            return {
                "data": self.any([identifiers, identifiers, identifiers, {"id": "t1"}])
            }

        attributes = {
            "parent_id": self.any([12, 12, "12", "12.0", None]),
            "nid": 5,
            "revision_id": 6,
            "fid": None,
        }
        members = {
            "attributes": {**attributes, "title": self.any(NAMES), "name": None},
            "relationships": {
                name: make_relationship()
                for name in ("field_subjects", "field_pdf", "field_roles", "parent")
            },
            "links": {"self": {"href": "https://catalog.example/x"}},
        }
        data = {
            "id": record_id,
            **self.some_keys(
                {member: self.some_keys(fields) for member, fields in members.items()}
            ),
        }
        errors = {
            "errors": self.some(
                lambda: self.any([{"detail": "a"}, {"detail": "b"}, {}])
            )
        }
        return self.any(
            [json.dumps({"data": data})] * 6
            + [json.dumps(errors), self.any(BAD_BODIES)]
        )

    def reply(self, seq: int, request: dict) -> dict:
        return {
            "seq": seq,
            "logged_at": self.time(),
            "request_id": self.any([request["request_id"]] * 12 + [None, -1]),
            "http_status": self.any([200, 200, 201, 204, 500, None]),
            "reply": self.record_text(request["target_id"]),
        }

    def node(self, node_id: str, title: str) -> dict:
        status = self.any([True, True, False])
        nid = self.random.randrange(20)
        changed = self.any([2, 2**40])
        return {
            "id": node_id,
            "nid": nid,
            "title": title,
            "status": status,
            "created": 0,
            "changed": changed,
        }

    def item(self, index: int) -> dict:
        def make_line() -> str | None:
            return self.any(
                [
                    *BLANKS[:3],
                    "The River ",
                    "the river",
                    *[" ".join(self.random.sample(WORDS, 9))] * 8,
                ]
            )

        array_fields = (
            "subjects",
            "instrumentation_metadata",
            "composition_metadata",
            "duplicates",
        )
        return {
            **self.node(f"i{index}", f"Song {index}"),
            **{
                f"field_{name}": self.some(
                    lambda: self.link("t"), 12 if name == "subjects" else 2
                )
                for name in array_fields
            },
            "path": self.any([None, {"alias": None}, {"alias": f"/{index}"}]),
            "field_box": self.any(["001", "002", "1", "", None, f"{index}"]),
            "field_item_id": self.any(["001", "002", "003", "", None]),
            "field_full_title": make_line(),
            "field_first_line": make_line(),
            "field_publish_date_text": self.any(DATES + BLANKS),
            "field_publish_date_year": self.any(
                [None, 0, 1499, 1500, 1897, 1925, 2100, 9999]
            ),
            "field_pdf": self.link("f"),
            "field_publisher": self.any(["t5", self.link("t")]),
            "field_people": self.child_links("c"),
            "field_images": self.child_links("m"),
        }

    def child(self, child_id: str) -> dict:
        parent_id = self.any([None, "1.0", *map(str, range(20))])
        return {"id": child_id, "revision_id": self.any([1, 2]), "parent_id": parent_id}

    def credit(self, index: int) -> dict:
        roles = self.some(lambda: self.any(["t0", "t1", "t2", self.link("t")]), 3)
        return {
            **self.child(f"c{index}"),
            "field_name": self.link("p"),
            "field_roles": roles,
        }

    def image(self, index: int) -> dict:
        return {
            **self.child(f"m{index}"),
            "field_page": self.any(
                [
                    "0",
                    "1",
                    "01",
                    "2",
                    "3a",
                    " 1",
                    "1\n",
                    "999999999",
                    "1000000000",
                    "",
                    None,
                ]
            ),
            "field_restricted": self.any([True, False, None]),
            "field_content_type": self.link("t"),
            "field_item_image": self.any(
                [None, *[{"id": self.link("f"), "alt": "Cover", "width": 9}] * 8]
            ),
        }

    def file(self, index: int) -> dict:
        return {
            "id": f"f{index}",
            "fid": index,
            "filename": self.any(["a.jpg", " a.jpg", "b.jpg", "", None]),
            "uri": self.any([None, {"url": None}, {"url": f"/files/{index}"}]),
            "filemime": self.any(["image/jpeg", "unknown", None]),
            "filesize": self.any([None, 0, index, 2**33]),
        }

    def term(self, index: int) -> dict:
        taxonomy = self.any(["subjects"] * 3 + ["publishers", "c"])
        name = self.any(TERM_NAMES[:8])
        if index < 3:
            taxonomy = "creator_r"
            name = ["composer", "composer", "lyricist"][index]
        parent_ids = self.some(lambda: self.any(["virtual", *[self.link("t")] * 3]), 3)
        return {
            "id": f"t{index}",
            "tid": index // 2,
            "taxonomy": taxonomy,
            "name": name,
            "parent": parent_ids,
        }
