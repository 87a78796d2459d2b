SELECT * FROM ${merged_searches} WHERE is_image_area
