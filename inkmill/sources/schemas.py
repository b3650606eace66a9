"""Declared schemas for the document collections and collector logs.

Documents store numbers and timestamps as strings, because the same field can arrive as `2010`, `2010.0` or `"2010"`.
These fields are cast to their target types during flattening.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StructType,
    TimestampNTZType,
)

from inkmill.functions.shapes import BOOLEAN, TEXT, TEXT_MAP, record, records

# Creator document fields that link to external profiles and websites.
SOCIAL_FIELDS = (
    "twitter",
    "pixiv",
    "naver",
    "website",
    "youtube",
    "weibo",
    "tumblr",
    "nicoVideo",
    "booth",
    "fanBox",
    "fantia",
    "melonBook",
    "namicomi",
    "skeb",
)


def _entity_schema(**fields: DataType) -> StructType:
    """Build an entity response schema covering the current (nested under `data`) and legacy (top-level) layouts."""
    attributes = record(**fields, createdAt=TEXT, updatedAt=TEXT, version=TEXT)
    relationships = records(id=TEXT, type=TEXT)
    return record(
        _id=TEXT,
        fetched_at=TEXT,
        result=TEXT,
        response=TEXT,
        data=record(
            id=TEXT, type=TEXT, attributes=attributes, relationships=relationships
        ),
        attributes=attributes,
        relationships=relationships,
    )


MANGA = record(
    _id=TEXT,
    id=TEXT,
    type=TEXT,
    attributes=record(
        title=TEXT_MAP,
        altTitles=ArrayType(TEXT_MAP),
        description=TEXT_MAP,
        links=TEXT_MAP,
        originalLanguage=TEXT,
        publicationDemographic=TEXT,
        status=TEXT,
        contentRating=TEXT,
        year=TEXT,
        createdAt=TEXT,
        updatedAt=TEXT,
        isLocked=BOOLEAN,
        lastChapter=TEXT,
        lastVolume=TEXT,
        latestUploadedChapter=TEXT,
        version=TEXT,
        state=TEXT,
        chapterNumbersResetOnNewVolume=BOOLEAN,
        availableTranslatedLanguages=ArrayType(TEXT),
        tags=records(id=TEXT, attributes=record(name=TEXT_MAP, group=TEXT)),
    ),
    relationships=records(
        id=TEXT,
        type=TEXT,
        related=TEXT,
        attributes=record(
            createdAt=TEXT,
            updatedAt=TEXT,
            version=TEXT,
            volume=TEXT,
            name=TEXT,
            fileName=TEXT,
        ),
    ),
)

CHAPTER = record(
    _id=TEXT,
    id=TEXT,
    type=TEXT,
    mangaId=TEXT,
    fetched_at=TEXT,
    attributes=record(
        volume=TEXT,
        chapter=TEXT,
        title=TEXT,
        translatedLanguage=TEXT,
        externalUrl=TEXT,
        isUnavailable=BOOLEAN,
        publishAt=TEXT,
        readableAt=TEXT,
        createdAt=TEXT,
        updatedAt=TEXT,
        pages=TEXT,
        version=TEXT,
    ),
    relationships=records(
        id=TEXT, type=TEXT, attributes=record(createdAt=TEXT, updatedAt=TEXT)
    ),
)

STATISTICS_METRICS = record(
    follows=TEXT,
    unavailableChaptersCount=TEXT,
    rating=record(average=TEXT, bayesian=TEXT),
    comments=record(threadId=TEXT, repliesCount=TEXT),
)

STATISTICS = record(
    _id=TEXT,
    mangaId=TEXT,
    fetched_at=TEXT,
    snapshotTime=TEXT,
    source=TEXT,
    statistics=STATISTICS_METRICS,
)

RELATED = record(
    _id=TEXT,
    fetched_at=TEXT,
    error=TEXT,
    relationships=records(id=TEXT, type=TEXT, related=TEXT),
)

TAG = record(
    _id=TEXT,
    attributes=record(name=TEXT_MAP, description=TEXT_MAP, group=TEXT, version=TEXT),
)

CREATOR = _entity_schema(
    name=TEXT, imageUrl=TEXT, biography=TEXT_MAP, **dict.fromkeys(SOCIAL_FIELDS, TEXT)
)

COVER = _entity_schema(description=TEXT, volume=TEXT, fileName=TEXT, locale=TEXT)

GROUP = _entity_schema(
    name=TEXT,
    altNames=ArrayType(TEXT_MAP),
    focusedLanguages=ArrayType(TEXT),
    locked=BOOLEAN,
    official=BOOLEAN,
    verified=BOOLEAN,
    inactive=BOOLEAN,
    website=TEXT,
    ircServer=TEXT,
    ircChannel=TEXT,
    discord=TEXT,
    contactEmail=TEXT,
    description=TEXT,
    twitter=TEXT,
    mangaUpdates=TEXT,
    publishDelay=TEXT,
)

SOURCE_RECORD = record(
    record_id=LongType(),
    fetched_at=TimestampNTZType(),
    _id=TEXT,
    source=TEXT,
    source_id=TEXT,
    source_url=TEXT,
    status=TEXT,
    main=TEXT_MAP,
    http=TEXT_MAP,
    errors=TEXT_MAP,
    reviews=records(reviewId=TEXT, user=TEXT, score=TEXT, date=TEXT, text=TEXT),
    recommendations=records(id=TEXT, slug=TEXT, title=TEXT, url=TEXT, reason=TEXT),
)

FETCH = record(
    fetch_id=LongType(),
    fetched_at=TimestampNTZType(),
    source=TEXT,
    kind=TEXT,
    source_id=TEXT,
    page=IntegerType(),
    url=TEXT,
    http_code=IntegerType(),
    elapsed_ms=IntegerType(),
    body=TEXT,
)

VIDEO_SEARCH = record(
    search_id=LongType(),
    fetched_at=TimestampNTZType(),
    manga_id=TEXT,
    query=TEXT,
    http_code=IntegerType(),
    html=TEXT,
)

VIDEO_DETAIL = record(
    detail_id=LongType(),
    fetched_at=TimestampNTZType(),
    video_id=TEXT,
    watch_html=TEXT,
    fallback_views=LongType(),
    snippet=record(
        title=TEXT, description=TEXT, defaultAudioLanguage=TEXT, defaultLanguage=TEXT
    ),
    comments=records(
        authorDisplayName=TEXT, text=TEXT, likeCount=LongType(), publishedAt=TEXT
    ),
    captions=records(
        method=TEXT, language=TEXT, segments=records(start=DoubleType(), text=TEXT)
    ),
)

TAG_LISTING = record(
    listing_id=LongType(),
    fetched_at=TimestampNTZType(),
    http_code=IntegerType(),
    body=TEXT,
)

READER_SCORE = record(
    score_id=LongType(),
    fetched_at=TimestampNTZType(),
    reader=TEXT,
    record_key=TEXT,
    score=IntegerType(),
)

DOCUMENT_SCHEMAS = {
    "manga_docs": MANGA,
    "chapter_docs": CHAPTER,
    "stat_docs": STATISTICS,
    "related_docs": RELATED,
    "tag_docs": TAG,
    "creator_docs": CREATOR,
    "cover_docs": COVER,
    "group_docs": GROUP,
}

LOG_SCHEMAS = {
    "source_records": SOURCE_RECORD,
    "fetch_log": FETCH,
    "video_searches": VIDEO_SEARCH,
    "video_details": VIDEO_DETAIL,
    "tag_listings": TAG_LISTING,
    "reader_scores": READER_SCORE,
}

SCHEMAS = DOCUMENT_SCHEMAS | LOG_SCHEMAS
