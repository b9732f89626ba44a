"""The content model of the catalog site: its resource types, vocabularies and link fields."""

from dataclasses import dataclass

FILE_TYPE = "file--file"
TERM_TYPE_PREFIX = "taxonomy_term--"

# Sentinel ids that the site returns for a deleted link target and for the root of a vocabulary.
MISSING = "missing"
VIRTUAL = "virtual"

# The site's vocabularies. "c" describes a page's content, "creator_r" holds the roles of credited people and
# "duplicat" holds the duplicate types.
VOCABULARIES = (
    "composition_metadata",
    "c",
    "creator_r",
    "duplicat",
    "instrumentation_metadata",
    "publishers",
    "subjects",
)
CONTENT_VOCABULARY = "c"
ROLE_VOCABULARY = "creator_r"
SUBJECT_VOCABULARY = "subjects"

# Sheet columns that contain person names, and a mapping from term columns to their vocabularies.
ROLE_FIELDS = ("composer", "lyricist", "arranger")
TERM_FIELDS = {
    "field_publisher": "publishers",
    "field_subjects": "subjects",
    "field_instrumentation_metadata": "instrumentation_metadata",
}

# Item fields that hold arrays of term ids, and those that hold arrays of (id, target_revision_id) child references.
TERM_LISTS = (
    "field_subjects",
    "field_instrumentation_metadata",
    "field_composition_metadata",
    "field_duplicates",
)
CHILD_LISTS = ("field_people", "field_images")


@dataclass(frozen=True)
class Site:
    """Installation-specific names and ids for the site."""

    api_root: str = "jsonapi"
    item_type: str = "node--collection_item"
    person_type: str = "node--collection_names"
    credit_type: str = "paragraph--collection_name"
    image_type: str = "paragraph--collection_item_image"
    item_type_id: str = "item-type"
    credit_type_id: str = "credit-type"
    image_type_id: str = "image-type"
    default_content_id: str = "default-content"
    number_attribute: str = "nid"
    revision_attribute: str = "revision_id"
    file_number_attribute: str = "fid"
    term_number_attribute: str = "tid"
    version_attribute: str = "vid"

    def attribute_for(self, column: str) -> str:
        """Return the site attribute name for a table column."""
        return {
            "nid": self.number_attribute,
            "revision_id": self.revision_attribute,
            "fid": self.file_number_attribute,
            "tid": self.term_number_attribute,
            "vid": self.version_attribute,
        }.get(column, column)

    def endpoint(self, resource_type: str) -> str:
        """Return a resource type's collection endpoint, e.g. ``jsonapi/file/file`` for ``file--file``."""
        return f"{self.api_root}/{resource_type.replace('--', '/')}"

    @property
    def pdf_upload_path(self) -> str:
        """The upload endpoint for item PDFs."""
        return f"{self.endpoint(self.item_type)}/field_pdf"

    @property
    def scan_upload_path(self) -> str:
        """The upload endpoint for page scans."""
        return f"{self.endpoint(self.image_type)}/field_item_image"


DEFAULT_SITE = Site()
