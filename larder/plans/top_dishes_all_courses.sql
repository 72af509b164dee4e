-- needs: top_aperitifs, top_appetizers, top_entrees, top_desserts
-- The four course rankings in one result.
SELECT 'aperitifs' AS course, rank, aperitifs AS dish, n FROM top_aperitifs
UNION ALL SELECT 'appetizers', rank, appetizers, n FROM top_appetizers
UNION ALL SELECT 'entrees', rank, entrees, n FROM top_entrees
UNION ALL SELECT 'desserts', rank, desserts, n FROM top_desserts
