SELECT id, severity, label AS severity_label, code AS severity_code
FROM bugs LEFT JOIN (VALUES
    ('fatal', 'fatal', 1), ('critical', 'fatal', 1), ('1', 'fatal', 1),
    ('serious', 'serious', 2), ('major', 'serious', 2), ('2', 'serious', 2),
    ('normal', 'normal', 3), ('3', 'normal', 3),
    ('minor', 'minor', 4), ('4', 'minor', 4),
    ('suggestion', 'suggestion', 5)
) spellings (severity, label, code) USING (severity)
