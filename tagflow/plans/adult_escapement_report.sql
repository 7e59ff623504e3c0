SELECT * FROM adult_report
