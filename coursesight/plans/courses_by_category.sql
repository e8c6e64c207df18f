-- Every catalogue row, projected.
SELECT id, title, category, subcategory, language FROM courses
