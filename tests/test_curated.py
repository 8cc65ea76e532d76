"""Curated master tables against their reference SQL, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from shelfsight.plans import curated as c
from tests.helpers import assert_same_rows

CASES = [
    (c.build_curated_users, c.CURATED_USERS_SQL),
    (c.build_rep_cohort, c.REP_COHORT_SQL),
    (c.build_title_case_names, c.TITLE_CASE_NAMES_SQL),
    (c.build_keep_active_images, c.KEEP_ACTIVE_IMAGES_SQL),
    (c.build_curated_visits, c.CURATED_VISITS_SQL),
    (c.build_visit_local_times, c.VISIT_LOCAL_TIMES_SQL),
    (c.build_task_catalog, c.TASK_CATALOG_SQL),
    (c.build_question_presentation, c.QUESTION_PRESENTATION_SQL),
    (c.build_product_presentation_default, c.PRODUCT_PRESENTATION_DEFAULT_SQL),
    (c.build_exclude_keyword_questions, c.EXCLUDE_KEYWORD_QUESTIONS_SQL),
    (c.build_curated_questions, c.CURATED_QUESTIONS_SQL),
    (c.build_library_match, c.LIBRARY_MATCH_SQL),
    (c.build_product_question_links, c.PRODUCT_QUESTION_LINKS_SQL),
    (c.build_curated_products, c.CURATED_PRODUCTS_SQL),
    (c.build_unlinked_products, c.UNLINKED_PRODUCTS_SQL),
    (c.build_scene_fields, c.SCENE_FIELDS_SQL),
    (c.build_one_image_per_url, c.ONE_IMAGE_PER_URL_SQL),
    (c.build_curated_images, c.CURATED_IMAGES_SQL),
    (c.build_images_without_recognition, c.IMAGES_WITHOUT_RECOGNITION_SQL),
    (c.build_duplicate_image_urls, c.DUPLICATE_IMAGE_URLS_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[b.__name__ for b, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, build, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(build(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_curated_images_hold_each_url_once(spark, request, folder):
    images = c.build_curated_images(spark, request.getfixturevalue(folder))
    rows = images.select("original_url").collect()
    urls = [r.original_url for r in rows]
    assert len(urls) == len(set(urls))  # NULL URLs collapse into one row too
