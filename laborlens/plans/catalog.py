"""Every job by name, for the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from laborlens.plans import feeds, history, labor, models, postings, ranking, skills
from laborlens.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # skill ranking and its steps
    "rank_skills": ranking.rank_skills,
    "rank_skills_by_term": ranking.rank_skills_by_term,
    "compare_scoring_modes": ranking.compare_scoring_modes,
    "rank_skills_by_month": ranking.rank_skills_by_month,
    "rank_skills_by_region": ranking.rank_skills_by_region,
    "rank_skills_by_occupation": ranking.rank_skills_by_occupation,
    "rank_skills_history": history.rank_skills_history,
    "posting_tokens": skills.posting_tokens,
    "legacy_token_buckets": skills.legacy_token_buckets,
    "hashed_term_counts": skills.hashed_term_counts,
    "bucket_idf": models.bucket_idf,
    "bucket_weights": skills.bucket_weights,
    "positional_token_weights": skills.positional_token_weights,
    "term_idf": models.term_idf,
    "term_scores_unfiltered": skills.term_scores_unfiltered,
    "dictionary_bucket_collisions": skills.dictionary_bucket_collisions,
    # supply and demand
    "labor_market_report": labor.labor_market_report,
    "project_labor_metrics": labor.project_labor_metrics,
    "graduate_line_count": labor.graduate_line_count,
    "classify_graduation_lines": labor.classify_graduation_lines,
    "graduates_by_program_family": labor.graduates_by_program_family,
    "computing_graduates_by_level": labor.computing_graduates_by_level,
    "cs_employment_total": labor.cs_employment_total,
    "parse_employment_lines": labor.parse_employment_lines,
    "employment_by_industry_education": labor.employment_by_industry_education,
    "project_jobs_by_industry": labor.project_jobs_by_industry,
    "labor_market_forecast": labor.labor_market_forecast,
    # postings
    "computing_postings": postings.computing_postings,
    "skill_sentences": postings.skill_sentences,
    "drop_posting_fields": postings.drop_posting_fields,
    "preview_postings": postings.preview_postings,
    "export_skill_sentences": postings.export_skill_sentences,
    "distinct_postings": postings.distinct_postings,
    "latest_posting_versions": postings.latest_posting_versions,
    "group_reposted_postings": postings.group_reposted_postings,
    "late_postings": postings.late_postings,
    "posting_field_profile": postings.posting_field_profile,
    "normalize_occupation_codes": postings.normalize_occupation_codes,
    "parse_expiry_dates": postings.parse_expiry_dates,
    "postings_by_month": postings.postings_by_month,
    "employer_posting_counts": postings.employer_posting_counts,
    "openings_by_region": postings.openings_by_region,
    "salary_summary_by_occupation": postings.salary_summary_by_occupation,
    "employer_repost_rate": postings.employer_repost_rate,
    "posting_version_history": postings.posting_version_history,
    "open_vacancies_by_month": postings.open_vacancies_by_month,
    "vacancy_survival": postings.vacancy_survival,
    "offers_on_day": postings.offers_on_day,
    "postings_rollup": postings.postings_rollup,
    "match_employer_names": postings.match_employer_names,
    # feeds
    "ingest_posting_feed": feeds.ingest_posting_feed,
    "feed_ingest_summary": feeds.feed_ingest_summary,
    "merge_posting_feed": feeds.merge_posting_feed,
    # skill mentions
    "skill_posting_counts": skills.skill_posting_counts,
    "skill_counts_by_month": skills.skill_counts_by_month,
    "tag_postings_with_skills": skills.tag_postings_with_skills,
    "skill_term_hits": skills.skill_term_hits,
    "top_skills_by_employer": skills.top_skills_by_employer,
    "skills_by_title_role": skills.skills_by_title_role,
    "skill_pair_cooccurrence": skills.skill_pair_cooccurrence,
    "related_skills": skills.related_skills,
    "skill_family_share": skills.skill_family_share,
    "skill_location_quotient": skills.skill_location_quotient,
    "skill_demand_trend": skills.skill_demand_trend,
    "salary_by_skill": skills.salary_by_skill,
    "openings_by_skill": skills.openings_by_skill,
    "skill_pay_premium": skills.skill_pay_premium,
    "skill_demand_vs_supply": skills.skill_demand_vs_supply,
    "find_matching_postings": skills.find_matching_postings,
    "discover_skill_terms": skills.discover_skill_terms,
    "frequent_skill_sets": skills.frequent_skill_sets,
    "learning_path": skills.learning_path,
    "skill_demand_breaks": skills.skill_demand_breaks,
    # approximate
    "approx_distinct_postings_by_month": skills.approx_distinct_postings_by_month,
    "approx_skill_posting_counts": skills.approx_skill_posting_counts,
    "approx_employers_per_skill": skills.approx_employers_per_skill,
    "approx_salary_quantiles": skills.approx_salary_quantiles,
    "approx_top_tokens": skills.approx_top_tokens,
    # models
    "classify_computing_postings": models.classify_computing_postings,
    "cluster_postings_by_skills": models.cluster_postings_by_skills,
    "score_new_postings": models.score_new_postings,
    "predict_missing_pay": models.predict_missing_pay,
    "forecast_openings": models.forecast_openings,
    "suggest_employer_skills": models.suggest_employer_skills,
    # streaming
    "stream_ingest_posting_feed": streaming.stream_ingest_posting_feed,
    "stream_latest_postings": streaming.stream_latest_postings,
    "stream_late_arrivals": streaming.stream_late_arrivals,
    "stream_rank_skills": streaming.stream_rank_skills,
    "stream_weekly_skill_counts": streaming.stream_weekly_skill_counts,
    "stream_silent_employers": streaming.stream_silent_employers,
    "stream_labor_market_report": streaming.stream_labor_market_report,
}
