"""DataFrame -> DataFrame operators: lookup, activity, popularity, reports and tag analyses."""
