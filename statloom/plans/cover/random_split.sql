SELECT cell_id, if(md5('1:' || cell_id) < 'cccccccd', 'train', 'test') AS split FROM forest_cells
