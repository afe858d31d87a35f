"""DataFrame -> DataFrame operators: buckets, reshaping, joins, filters, preparation,
relations between columns, point rules, clustering, classifiers and alerts."""
