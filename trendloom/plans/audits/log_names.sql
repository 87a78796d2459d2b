SELECT unnest(['search_history', 'search_area_history', 'click_out', 'saved']) AS source
