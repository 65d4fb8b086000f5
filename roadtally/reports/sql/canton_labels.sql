-- Dashboard labels. Each dashboard table uses the labels up to some place in this list.
SELECT unnest(labels) AS label, label[-3:-2] AS canton, generate_subscripts(labels, 1) AS place
FROM (SELECT ['Vaud (VD)', 'Geneva (GE)', 'Valais (VS)', 'Neuchâtel (NE)', 'Fribourg (FR)', 'Jura (JU)', 'Berne (BE)',
              'Zurich (ZH)', 'Aargau (AG)', 'Lucerne (LU)', 'Ticino (TI)', 'St. Gallen (SG)', 'Graubünden (GR)',
              'Solothurn (SO)', 'Basel-Stadt (BS)', 'Basel-Landschaft (BL)', 'Thurgau (TG)', 'Schaffhausen (SH)',
              'Zug (ZG)'] AS labels)
