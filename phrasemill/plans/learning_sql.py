"""DuckDB reference SQL for the only query in ``learning`` with a closed-form solution."""

from phrasemill.plans.shared_sql import naive_bayes_sql

FEEDBACK_SENTIMENT_FROM_PHRASES = naive_bayes_sql("phrases")
