"""Promo-code and advertising attribution on Apache Spark: from dirty CSV feeds to daily facts and reports."""
